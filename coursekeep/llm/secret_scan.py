"""Secret scanning using only built-in DataFrame functions.

High-recall regexes extract candidates. A random forest trained on labelled findings then filters
out false positives such as placeholders, checksums, identifiers and ordinary words. Its features
include the candidate's length, character class transitions, dictionary word coverage, document
path and surrounding context.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursekeep.functions.common import first_match
from coursekeep.functions.text import or_empty
from coursekeep.llm.forest import Forest
from coursekeep.llm.sampling import balanced_sample

CONTEXT_CHARS = 32

# Documented prefixes of well-known credential formats.
KNOWN_FORMATS = {
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_|github_pat_",
    "gitlab_token": r"glpat-",
    "google_api_key": r"AIza",
    "slack_token": r"xox[abprs]-",
    "stripe_key": r"[sr]k_live_",
    "json_web_token": r"eyJ",
    "private_key": r"-----BEGIN ",
}
# Words that are common in placeholders, identifiers and prose but rare in random credentials.
DICTIONARY = tuple("""
    abcdef access account admin and api application auth bar base build change class client code
    config create data default demo dummy empty enter env example factory fake false file foo for
    get handler here hidden insert invalid key local login manager missing module name none not
    null optional pass password path placeholder please private provided provider public read
    redacted removed replace request required response sample secret server service session set
    settings some string test the this todo token true undefined unknown user value variable
    version with word xxx your 0000 123456
    """.split())
# Keyword patterns matched against a candidate's surrounding context or document path.
SECRET_WORDS = "password|passwd|pwd|secret|token|key|credential|auth"
HARMLESS_WORDS = (
    r"commit|sha\d*|md5|hash|checksum|digest|etag|uuid|guid|id|revision|public|version"
)
EXAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|e\.g"
EXAMPLE_PATHS = r"test|spec|mock|fixture|example|sample|docs?\b|readme|\.md$|\.lock$"
SETTINGS_PATHS = (
    r"env|conf|setting|secret|credential|deploy|\.ya?ml$|\.ini$|\.properties$"
)

# Prefixes that indicate a credential: a secret-like assignment, an auth scheme or a URL username.
_ASSIGNMENT = r"""[:=]>?[ \t]{0,8}+["']?+"""
_AFTER_SECRET_NAME = (
    rf"""(?=[:=])(?<=(?i:{SECRET_WORDS})[\w-]{{0,20}}["']?[ \t]{{0,8}})"""
)
_AUTH_SCHEME = r"(?:Bearer|Basic) "
_URL_USER_PREFIX = r"://[^\s:/@]{1,64}+:"
# Values matched without context. Long tokens need a letter and, except for AWS keys, a digit.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[\w+/=\s]*+(?:-----END [A-Z ]{0,27}-----)?"
)
_JWT = r"eyJ[\w-]{8,}+\.[\w-]++\.[\w-]*+"
_LONG_TOKEN = (
    r"(?=[\w+/-]{20})(?=AKIA|ASIA|[A-Za-z_+/-]*+\d)(?=[\d_+/-]*+[A-Za-z])[\w+/-]++"
)
_CANDIDATE = "|".join(
    [
        _PRIVATE_KEY,
        rf"""{_AFTER_SECRET_NAME}{_ASSIGNMENT}(?!{_AUTH_SCHEME}|//)[^\s"',;]{{6,}}+""",
        rf"{_AUTH_SCHEME}[\w.~+/=-]{{12,}}+",
        rf"{_URL_USER_PREFIX}[^\s/@]{{3,}}+(?=@)",
        rf"(?<![\w+/-])(?:{_JWT}|{_LONG_TOKEN}(?:==?(?!\S))?)",
    ]
)
_CREDENTIAL_PREFIX = rf"^(?:{_URL_USER_PREFIX}|{_ASSIGNMENT}|{_AUTH_SCHEME})"


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, *, path: str = "source") -> DataFrame:
    """Extract candidate credentials as rows of doc_id, path, start, value, before and after.

    ``start`` is a zero-based code point offset, and before and after hold the surrounding context.
    Add an ``is_secret`` column to use these rows as training data for ``train_secret_filter``.
    Unlike the output of ``scan_secrets``, they contain the values in plaintext.
    """
    pattern = F.lit(_CANDIDATE)
    doc_key = F.struct(
        "doc_id", F.col(path).cast("string").alias("path"), F.xxhash64("text")
    )
    # Explode a single-element array so Spark doesn't re-evaluate the regex in the filter.
    matches = F.explode(F.array(F.regexp_extract_all("text", pattern, 0))).alias(
        "matches"
    )
    matched_docs = docs.select(doc_key.alias("document"), "text", matches).where(
        F.size("matches") > 0
    )

    gaps = F.col("gaps")

    def with_context(match: Column, index: Column) -> Column:
        return F.struct(
            match.alias("match"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("gap"),
            F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
        )

    candidates = (
        matched_docs.withColumn("gaps", F.explode(F.array(F.split("text", pattern))))
        .select("document", F.posexplode(F.transform("matches", with_context)))
        .select("document", "pos", "col.*")
        .distinct()
    )
    end_offset = F.sum("advance").over(Window.partitionBy("document").orderBy("pos"))
    value = F.regexp_replace("match", _CREDENTIAL_PREFIX, "")
    before = F.concat("gap", F.regexp_extract("match", _CREDENTIAL_PREFIX, 0))
    return candidates.select(
        "document.doc_id",
        "document.path",
        (end_offset - F.length(value)).alias("start"),
        value.alias("value"),
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )


def train_secret_filter(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    sample_rows: int = 50_000,
    trees: int = 30,
    depth: int = 8,
) -> SecretFilter:
    """Train a filter on at most ``sample_rows`` findings (path, value, before, after, is_secret).

    Findings with a null label or a null or empty value are ignored. Both classes must be present.
    """
    labelled = findings.where(F.col("is_secret").isNotNull() & (F.length("value") > 0))
    label = F.col("is_secret").cast("boolean").alias("label")
    examples = labelled.select(
        _features(dictionary).alias("features"), label, F.xxhash64("value")
    )
    sample = balanced_sample(
        examples.toDF("features", "label", "lot"), ["label"], sample_rows
    )
    if sample.select("label").distinct().count() < 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    return SecretFilter(Forest.fit(sample, trees=trees, depth=depth), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    *,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return doc_id, start, length, kind, value_sha256, score and is_secret for each candidate.

    Long texts are not truncated, and null or empty texts yield no candidates. A null path is
    treated as empty, and a null doc_id is passed through. ``threshold`` is inclusive. Duplicate
    rows are reported once. Other columns are ignored, and empty input produces empty output.
    """
    scored = find_candidates(docs, path=path).select(
        "doc_id",
        "start",
        F.length("value").cast("bigint").alias("length"),
        F.coalesce(_detect_known_format(), F.lit("generic")).alias("kind"),
        F.sha2("value", 256).alias("value_sha256"),
        F.explode(F.array(model.forest.probability(_features(model.dictionary)))).alias(
            "score"
        ),
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def _detect_known_format() -> Column:
    formats = KNOWN_FORMATS.items()
    return first_match(
        (F.col("value").rlike(f"^(?:{prefix})"), kind) for kind, prefix in formats
    )


def _features(dictionary: Sequence[str]) -> Column:
    """Build the random forest's feature vector for a finding."""
    value, length = F.col("value"), F.length("value")
    before, after, path = (
        F.lower(or_empty(name)) for name in ("before", "after", "path")
    )
    char_classes = ["[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]"]
    num_runs = F.regexp_count(
        value, F.lit("|".join(f"{char_class}+" for char_class in char_classes))
    )
    word_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    features = [
        length,
        (num_runs - 1) / length,
        *(
            F.regexp_count(value, F.lit(char_class)) / length
            for char_class in char_classes
        ),
        F.size(F.array_distinct(F.split(value, ""))),
        1 - F.length(F.regexp_replace(F.lower(value), word_pattern, "")) / length,
        _detect_known_format().isNotNull(),
        value.rlike(r"^[$%<{\[]|\w[(\[]"),
        path.rlike(EXAMPLE_PATHS),
        path.rlike(SETTINGS_PATHS),
        before.rlike(rf"(?:{SECRET_WORDS}|bearer|basic)[\w-]*\W*$|{_URL_USER_PREFIX}$"),
        before.rlike(rf"(?<![a-z])(?:{HARMLESS_WORDS})(?:[ _-]key)?\W*$"),
        F.concat_ws(" ", before, after).rlike(EXAMPLE_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))
