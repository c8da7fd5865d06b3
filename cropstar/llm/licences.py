"""Licence detection by matching digests of canonicalized text.

Texts that differ only in case, spacing, punctuation, copyright lines or equivalent spellings have one canonical form,
much as in the SPDX matching guidelines. The digests of a document's full text and of each paragraph and line are
hash-joined to the digests of known licences and notices. There is no fuzzy matching: neither a licence with one
word changed nor a sentence that only mentions a licence will match.
"""

import csv
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)

from cropstar.operators.skew import salted_join
from cropstar.storage import materialize

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+(?:copyright\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4}).*"
    r"(?:\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$)?"
)
# Variant -> canonical spelling, applied after spaces and punctuation are stripped.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Notice prefixes treated as equivalent to "License:".
_NOTICE_PREFIX = (
    "^(?:spdxlicenseidentifier|(?:(?:this|the)?(?:work|file|project|software|code|program|document|text|content)is)?"
    "(?:licensed|released|distributed|published|available)under(?:thetermsof)?(?:the|a(?=c))?)"
)


def _canonical_lines(text: Column) -> Column:
    """Strip copyright lines, keep only letters, digits and newlines, and normalize case and spelling."""
    text = lower(replace(replace(text, lit("\r\n"), lit("\n")), lit("&"), lit("and")))
    text = regexp_replace(
        regexp_replace(text, _COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", ""
    )
    for variant, spelling in _SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(spelling))
    return text


def _digest(lines: Column) -> Column:
    canonical = regexp_replace(replace(lines, lit("\n")), _NOTICE_PREFIX, "license")
    return unhex(sha2(canonical, 256))


def load_known_licences(spark: SparkSession) -> DataFrame:
    """Load the bundled full licence texts, file headers and one-line notices as (licence, category, text)."""
    data_dir = files("cropstar.llm").joinpath("data")
    rows = []
    for entry in csv.DictReader(
        data_dir.joinpath("licence_names.csv").read_text("utf-8").splitlines()
    ):
        names = (entry["licence"], *entry.pop("names").split("|"))
        texts = [
            f"License: {name}{suffix}" for name in names for suffix in ("", " License")
        ]
        full_text, header = (
            data_dir.joinpath("licences", f"{entry['licence']}{suffix}.txt")
            for suffix in ("", ".notice")
        )
        if full_text.is_file():
            texts += [
                f"{title}\n{full_text.read_text('utf-8')}" for title in ("", *names)
            ]
        if header.is_file():
            # A header embedded in a source file is matched by its first paragraph, which names the licence.
            texts += [
                header.read_text("utf-8"),
                header.read_text("utf-8").split("\n\n")[0],
            ]
        rows += [entry | {"text": text} for text in texts]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def find_licences(
    docs: DataFrame, known_licences: DataFrame, max_broadcast_digests: int = 200_000
) -> DataFrame:
    """Match ``docs`` (doc_id, text) against ``known_licences`` (licence, category, text).

    Returns (doc_id, licence, category, entire), where ``entire`` is true if the whole document matches and false if
    only a paragraph or line does. Uses a broadcast join for up to ``max_broadcast_digests`` known digests and a
    salted shuffle join above that, with identical results.

    Texts are not truncated. On either side, texts that are null, empty or only punctuation and copyright lines never
    match. A text listed under two licences returns both. Duplicate rows and notices count once, null ids are
    preserved, the result is empty if either input is, and other columns are ignored.
    """
    digests = known_licences.select(
        _digest(_canonical_lines(col("text"))).alias("digest"), "licence", "category"
    )
    digests = materialize(
        digests.filter(col("digest") != _digest(lit(""))).distinct(), "licences"
    )

    def split_segments(lines: Column) -> Column:
        parts = array_union(split(lines, "\n\n+"), split(lines, "\n"))
        return concat(array(lines), array_remove(parts, lines))

    # Bind the canonical text to a lambda argument so it is evaluated once, however often it is referenced.
    segments = transform(array(_canonical_lines(col("text"))), split_segments)[0]
    matches = docs.select("doc_id", posexplode(segments).alias("unit", "lines"))
    matches = matches.select("doc_id", "unit", _digest(col("lines")).alias("digest"))
    if digests.count() <= max_broadcast_digests:
        matches = matches.join(broadcast(digests), "digest")
    else:
        matches = salted_join(
            materialize(matches, "units"), digests, ["digest"], ["doc_id", "unit"]
        )
    return matches.groupBy("doc_id", "licence", "category").agg(
        (F.min("unit") == 0).alias("entire")
    )


def licences_per_document(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return (doc_id, licences, category, is_licence_text) for every document.

    Rows with the same id, including null, are aggregated together. ``category`` is the most restrictive among the
    sorted ``licences``, or null if there are none. Categories not in ``CATEGORIES`` rank as most restrictive.
    """
    permissiveness = array_position(lit(list(reversed(CATEGORIES))), col("category"))
    summary = matches.groupBy(col("doc_id").alias("found_id")).agg(
        sort_array(collect_set("licence")).alias("licences"),
        min_by("category", struct(coalesce(permissiveness, lit(0)), "category")).alias(
            "category"
        ),
        F.max("entire").alias("entire"),
    )
    joined = docs.select("doc_id").join(
        summary, col("doc_id").eqNullSafe(col("found_id")), "left"
    )
    return joined.select(
        "doc_id",
        coalesce("licences", array()).alias("licences"),
        "category",
        coalesce("entire", lit(False)).alias("is_licence_text"),
    )
