"""Workforce analytics: agent productivity, ramp-up and movement between projects."""
