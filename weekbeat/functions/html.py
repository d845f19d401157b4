"""Column expressions for rendering HTML. Data values are always escaped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replace ampersands first to avoid double-escaping the other entities.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def escape(value: Column | str) -> Column:
    """Convert a value to HTML-escaped text; null becomes an empty string."""
    text = F.concat_ws("", value)
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def html_element(tag: str, *markup: Column) -> Column:
    """Wrap rendered HTML fragments in a tag without escaping them."""
    return F.concat(F.lit(f"<{tag}>"), *markup, F.lit(f"</{tag}>"))


def table_row(*values: Column | str) -> Column:
    """Render a table row with one escaped value per cell."""
    return html_element("tr", *(html_element("td", escape(value)) for value in values))
