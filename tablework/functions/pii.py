"""Personal-data and prompt-injection detection and masking as Column expressions.

Every test is a JVM regex (``rlike`` / ``regexp_replace``), so scanning and
masking stay inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Personal-data patterns, in flag order: (flag, regex). Email ignores case.
PII_PATTERNS = [
    ("pii:email", r"(?i)[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}"),
    ("pii:phone", r"\b(?:\+?1[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b"),
    ("pii:ssn", r"\b\d{3}-\d{2}-\d{4}\b"),
    ("pii:credit_card", r"\b(?:\d[ -]*?){13,16}\b"),
    ("pii:ip_address", r"\b(?:\d{1,3}\.){3}\d{1,3}\b"),
]

# Prompt-injection phrases, matched ignoring case.
INJECTION_PATTERNS = [
    r"ignore (all )?previous instructions",
    r"disregard (the )?(above|prior|previous)",
    r"system prompt",
    r"you are now (a |an )?",
    r"act as if",
    r"</?(system|user|assistant)>",
]

MASK = "***"


def injection_regex(extra: Sequence[str] = ()) -> str:
    return "(?i)(" + "|".join([*INJECTION_PATTERNS, *extra]) + ")"


def flag_list(text: Column, extra_injection: Sequence[str] = ()) -> Column:
    """Comma-separated hits in fixed order (pii kinds, then prompt_injection); "" for
    none and for empty or null text."""
    t = F.coalesce(text, F.lit(""))
    hits = [F.when(t.rlike(rx), F.lit(flag)) for flag, rx in PII_PATTERNS]
    hits.append(F.when(t.rlike(injection_regex(extra_injection)), F.lit("prompt_injection")))
    return F.concat_ws(",", *hits)


def mask_pii(text: Column, token: str = MASK) -> Column:
    """Replace every match of each pattern in turn, each pass on the previous result."""
    out = text
    for _, rx in PII_PATTERNS:
        out = F.regexp_replace(out, rx, token)
    return out


def custom_flags(text: Column, words: Sequence[str], patterns: Sequence[str]) -> Column:
    """Flags of a caller's own rules, joined by commas; "" for none and for null text.

    ``profanity`` if the text contains any of ``words``, also inside other words, then for each
    regular expression found ``custom:`` and its first 20 characters. Case does not matter.
    """
    t = F.coalesce(text, F.lit(""))
    listed = "|".join("\\Q" + w.replace("\\E", "\\E\\\\E\\Q") + "\\E" for w in words if w)
    hits = [F.when(t.rlike(f"(?iu)({listed})"), F.lit("profanity"))] if listed else []
    for pattern in patterns:
        check_pattern(pattern)
        hits.append(F.when(t.rlike(f"(?iu)(?:{pattern})"), F.lit(f"custom:{pattern[:20]}")))
    return F.concat_ws(",", *hits) if hits else F.lit("")


def check_pattern(pattern: str) -> None:
    """Raise an error that names the pattern unless it is a regular expression of the JVM."""
    jvm = SparkSession.active().sparkContext._jvm
    try:
        jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(f"invalid pattern {pattern!r}: {error}") from None
