"""Licence detection from sequences of legal sentences, using native Spark expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.license_rules import KEYWORDS, RULES, SENTENCE_PATTERNS

UNKNOWN = "unknown"

# Licence headers are line-wrapped comments, so a line break only ends a sentence when it is
# followed by an empty line or by a word that starts a legal sentence.
_SENTENCE_START = (
    "Copyright|Licen[sc]ed|Released|Distributed|Published|Permission|Redistribution|Neither"
    "|All [Rr]ights|SPDX|This "
)
_SENTENCE_END = (
    r"[.!?:\n](?:"
    r"(?<!\n)(?<!\bv\.)(?<!Identifier:)(?=\s)"
    rf"|(?<=\n)[ \t\r/*#;%>-]{{0,40}}(?=\n|{_SENTENCE_START})"
    r")"
)
_SPDX_TAG_LINE = r"(SPDX-License-Identifier:[^\n]*)"


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license``, without a shuffle or Python UDFs.

    The text is split into sentences. Each one containing a keyword is normalised and mapped to a
    known sentence identifier or ``unknown``, producing ``license_sentences``. The rules are applied
    in order to that sequence, serialised as ``<first><second>``, and each replaces its matches with
    ``[licence]``. ``licenses`` lists the distinct matches in order of appearance, and ``license``
    is the first of them. "All rights reserved" is reported only when no licence is granted. For a
    compound SPDX expression, only the first licence is detected.

    Null, empty and unlicensed texts get empty arrays and a null ``license``. Texts are never
    truncated, and duplicate rows are scanned independently.
    """
    content = F.col(text).cast("string")
    sentences = F.split(
        F.regexp_replace(content, _SPDX_TAG_LINE, "$1. "), _SENTENCE_END
    )
    candidates = F.filter(
        sentences, lambda sentence: _contains_keyword(sentence, keywords)
    )
    identifiers = F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda s: _identify_sentence(s, patterns),
    )
    empty_array = F.array().cast("array<string>")
    sentence_ids = F.when(_contains_keyword(content, keywords), identifiers).otherwise(
        empty_array
    )

    sequence = F.col("license_sentences")
    licenses = F.when(F.size(sequence) > 0, _match_licenses(sequence, rules)).otherwise(
        empty_array
    )
    scanned_df = docs.withColumn("license_sentences", sentence_ids).withColumn(
        "licenses", licenses
    )
    return scanned_df.withColumn("license", F.get("licenses", 0))


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check for any keyword, using a single-element array to lowercase the text only once."""
    return F.exists(
        F.array(F.lower(text)), lambda s: reduce(or_, map(s.contains, keywords))
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _identify_sentence(sentence: Column, patterns: Mapping[str, str]) -> Column:
    matches = (
        F.when(sentence.rlike(f"^(?:{regex})$"), name)
        for name, regex in patterns.items()
    )
    return F.coalesce(*matches, F.lit(UNKNOWN))


def _match_licenses(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    for name, pattern in rules:
        sequence = F.regexp_replace(sequence, pattern, f"[{name}]")
    return F.array_distinct(F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"), 1))
