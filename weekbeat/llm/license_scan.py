"""Rule-based license detection using only built-in Spark functions.

Each text is tokenized into words, and a rule is evaluated only if one of its keywords is present.
When detections overlap, any contained in a longer one is suppressed, and the earliest rule takes
precedence among the rest.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekbeat.llm.corpus import constant, locator, lower_ascii, whole_text
from weekbeat.llm.license_rules import RULES, LicenseRule

# Matches runs of lowercase ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ROW_KEY_COLS = ("locator", "row", "n_words")
_DETECTION_COLS = ("first_word", "last_word", "rule")


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return ``n_words``, ``detections``, ``labels`` and ``score`` for each ``doc_id``.

    Each detection has zero-based ``first_word`` and ``last_word`` positions, its ``rule`` index,
    that rule's ``label``, ``confidence`` and ``is_base``, and a ``suppressed`` flag. The sorted
    labels come from base-rule and unsuppressed detections, and the score is their highest
    confidence. Documents without detections get empty arrays and a score of 0.
    """
    metadata = constant(
        [rule._asdict() for rule in rules],
        "array<struct<label:string,confidence:double,is_base:boolean>>",
    )
    resolved = _resolve_overlaps(_match_rules(documents, rules)).withColumn(
        "facts", metadata[F.col("rule")]
    )
    detection = F.when(
        F.isnotnull("rule"), F.struct(*_DETECTION_COLS, "facts.*", "suppressed")
    )
    scans = resolved.withColumn("detection", detection).groupBy(*_ROW_KEY_COLS)
    scans = scans.agg(F.sort_array(F.collect_list("detection")).alias("detections"))
    retained = F.expr("filter(detections, each -> each.is_base OR NOT each.suppressed)")
    return scans.select(
        "locator.doc_id",
        "n_words",
        "detections",
        F.sort_array(F.array_distinct(retained["label"])).alias("labels"),
        F.coalesce(F.array_max(retained["confidence"]), F.lit(0.0)).alias("score"),
    )


def _match_rules(documents: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, plus a placeholder row with a null rule for each document."""
    rules_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords.split():
            rules_by_keyword[keyword].append(rule_index)
    rule_lookup = constant(rules_by_keyword, "map<string,array<int>>")
    keywords = F.array_intersect("words", F.map_keys(rule_lookup))
    candidates = F.array_distinct(
        F.flatten(F.transform(keywords, lambda word: rule_lookup[word]))
    )

    words = F.regexp_extract_all(lower_ascii(whole_text()), F.lit(WORD_PATTERN), 0)
    df = documents.select(locator(), words.alias("words")).withColumn(
        "gated", candidates
    )
    # Prefix each word with its index so that positions can be read from the matched text.
    indexed_text = (
        "array_join(transform(words, (word, n) -> concat(n, ':', word)), ' ')"
    )
    df = df.selectExpr(
        "locator",
        "monotonically_increasing_id() AS row",
        "bigint(size(words)) AS n_words",
        f"if(size(gated) > 0, concat(' ', {indexed_text}), NULL) AS numbered",
        "array_append(gated, NULL) AS gated",
    )
    patterns = constant(
        [_to_indexed_pattern(rule.pattern) for rule in rules], "array<string>"
    )
    matches = F.regexp_extract_all("numbered", patterns[F.col("rule")], 0)
    df = df.withColumn("rule", F.explode_outer("gated"))
    df = df.withColumn("match", F.explode_outer(matches))
    return df.filter("rule IS NULL OR match IS NOT NULL").select(
        *_ROW_KEY_COLS,
        _word_index(1).alias("first_word"),
        _word_index(-1).alias("last_word"),
        "rule",
    )


def _to_indexed_pattern(pattern: str) -> str:
    """Rewrite a pattern to match whole words in ``index:word`` format."""
    return f" (?:{pattern})".replace(" ", r"(?: \d++:)") + "(?![^ ])"


def _word_index(position: int) -> Column:
    word = F.substring_index(F.ltrim("match"), " ", position)
    return F.substring_index(word, ":", 1).cast("bigint")


def _resolve_overlaps(matches: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag to each match. All steps share one shuffle of narrow rows."""
    # The row ID distinguishes duplicate rows but can change on retry, so it is not a shuffle key.
    matches = matches.repartition("locator")
    span_window = Window.partitionBy(*_ROW_KEY_COLS).orderBy(
        "first_word", F.desc("last_word"), "rule"
    )
    max_end = F.max("last_word").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    words = matches.withColumn(
        "contained", F.coalesce(max_end >= F.col("last_word"), F.lit(False))
    )
    words = words.withColumn(
        "word", F.explode_outer(F.sequence("first_word", "last_word"))
    )
    best_rule = F.min(F.expr("if(contained, NULL, rule)")).over(
        Window.partitionBy(*_ROW_KEY_COLS, "word")
    )
    words = words.withColumn("lost", F.col("contained") | (F.col("rule") != best_rule))
    return words.groupBy(*_ROW_KEY_COLS, *_DETECTION_COLS).agg(
        F.bool_or("lost").alias("suppressed")
    )
