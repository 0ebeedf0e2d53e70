"""Detect credentials in text using only built-in DataFrame functions.

A high-recall regex extracts candidates. Most are checksums, identifiers or placeholders, so a random forest trained
on labelled findings scores each by its length, character transitions, dictionary coverage, document path and
surrounding context.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.columns import evaluate_once
from staylens.llm.forest import train_forest
from staylens.llm.tables import sanitize_text
from staylens.workspace import materialize

# Words that commonly appear in identifiers and placeholders.
COMMON_WORDS = """
    access account action admin api app array auth base buffer build cache change check class client code config
    connection content context control count create data default delete demo dev dummy element error event example
    factory fake field file form get handle hash header here host http index info input insert item java json key
    length list load local login main manager message method model name node null number object option output page
    param pass path placeholder port private process prod provider public query read redacted replace report request
    response result sample secret server service session set size source start state status store stream string
    system table test text the time token type update url user util value version view window with word write your
""".split()

_CREDENTIAL_PATTERN = (
    "pass(?:word|wd|phrase)?|pwd|secret|token|key|credential|auth|bearer"
)
_CHECKSUM_PATTERN = r"sha\d*|md5|checksum|hash|digest|commit|revision|etag|uuid|guid|id|version|order|serial"
_PLACEHOLDER_PATTERN = "example|sample|dummy|fake|placeholder|replace|your"
_SENSITIVE_PATH_PATTERN = r"\.env|\.pem|\.ssh|config|secret|credential|settings|deploy"
_BENIGN_PATH_PATTERN = r"test|example|sample|fixture|docs?/|readme|\.lock|\.sum"

_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_LONG_MIXED_LOOKAHEAD = (
    f"(?={_KEY_CHAR_PATTERN}{{16}})(?={_KEY_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z]))"
)
_BASE64_PADDING_PATTERN = r"""(?:={1,2}+(?!["']?\w))?"""
_LONG_MIXED_TOKEN_PATTERN = f"(?<!{_KEY_CHAR_PATTERN}){_LONG_MIXED_LOOKAHEAD}{_KEY_CHAR_PATTERN}++{_BASE64_PADDING_PATTERN}"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["']?)[^\s"'=:,;][^\s"',;]{7,}+"""
_ACCESS_KEY_ID_PATTERN = r"A[KS]IA[A-Z]{16}\b"
_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_CANDIDATE_PATTERN = f"(?<![a-z])(?:{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_MIXED_TOKEN_PATTERN}|{_ACCESS_KEY_ID_PATTERN})"

_CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class SecretModel:
    """A random ``forest`` as a SQL expression over the features, and the ``dictionary`` used to compute them."""

    forest: str
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path: Column | str = "source") -> DataFrame:
    """Extract one row per candidate secret.

    Returns ``doc_id``, ``path``, the zero-based ``start``, ``value`` and the context ``before`` and ``after`` it.

    Candidates are private key blocks, values of eight or more characters after ``=`` or ``:``, and runs of sixteen or
    more key characters with a digit or mixed case. Null or empty text yields no candidates, a null path becomes an
    empty string, and a null id is preserved. Candidates from duplicate rows are deduplicated.
    """
    path_col = F.coalesce(path, F.lit("")).alias("path")
    texts = docs.select(
        F.col("doc_id").cast("long"), path_col, sanitize_text().alias("text")
    )
    matched = texts.withColumn(
        "values",
        evaluate_once(F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)),
    )
    split_texts = matched.where(F.size("values") > 0).select(
        "doc_id",
        "path",
        "values",
        F.xxhash64("text").alias("version"),
        F.split("text", _CANDIDATE_PATTERN).alias("gaps"),
    )
    match_index, gaps = F.col("number"), F.col("gaps")
    preceding_text = F.concat_ws(
        "", F.get("values", match_index - 1), gaps[match_index]
    )
    candidates = split_texts.select(
        "*", F.posexplode("values").alias("number", "value")
    ).select(
        "doc_id",
        "path",
        "version",
        "number",
        "value",
        F.length(gaps[match_index]).alias("gap"),
        F.right(preceding_text, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.left(gaps[match_index + 1], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
    )
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("doc_id", "path", "version").orderBy(match_index)
    )
    start = (end - F.length("value")).alias("start")
    return candidates.distinct().select(
        "doc_id", "path", start, "value", "before", "after"
    )


def train_secret_model(
    findings: DataFrame,
    max_examples: int = 20_000,
    dictionary: Sequence[str] = tuple(COMMON_WORDS),
    num_trees: int = 15,
    max_depth: int = 7,
) -> SecretModel:
    """Train the secret classifier on at most ``max_examples`` distinct findings, sampled by hash.

    ``findings`` has ``value``, ``before``, ``after`` and ``path`` as returned by ``find_candidates``, and a boolean
    ``is_secret`` label. Rows without a value or a label are dropped, and other nulls become empty strings.
    """
    labelled = findings.where(F.col("is_secret").isNotNull() & (F.col("value") != ""))
    deduplicated = (
        labelled.select("value", "before", "after", "path", "is_secret")
        .fillna("")
        .distinct()
    )
    sampled = deduplicated.orderBy(F.xxhash64(*deduplicated.columns)).limit(
        max_examples
    )
    features = _build_features(dictionary)
    examples = sampled.withColumns(features).select(
        *features, F.col("is_secret").cast("double").alias("label")
    )
    return SecretModel(
        train_forest(materialize(examples), list(features), num_trees, max_depth),
        dictionary,
    )


def scan_for_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Score each candidate from ``find_candidates``.

    Returns ``doc_id``, ``start``, ``length``, ``score``, ``is_secret`` and ``preview``. The preview is the first
    quarter of the value, capped at four characters, so that the report itself does not leak secrets.
    """
    featurized = find_candidates(docs, path).withColumns(
        _build_features(model.dictionary)
    )
    return featurized.withColumn("score", F.expr(model.forest)).select(
        "doc_id",
        "start",
        F.col("length").cast("long"),
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
        F.left("value", F.expr("int(least(length div 4, 4))")).alias("preview"),
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = F.col("value"), F.length("value")

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    def contains_pattern(text: Column | str, pattern: str) -> Column:
        return F.lower(text).rlike(pattern).cast("int")

    longest_first = sorted(map(re.escape, dictionary), key=len, reverse=True)
    return {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[-_./]"),
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(32)),
        "digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "consonant_transitions": match_ratio(
            "(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz])"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": match_ratio(f"(?i){'|'.join(longest_first)}"),
        "sensitive_path": contains_pattern("path", _SENSITIVE_PATH_PATTERN),
        "harmless_path": contains_pattern("path", _BENIGN_PATH_PATTERN),
        "credential_before": contains_pattern(
            "before", rf"(?:{_CREDENTIAL_PATTERN})\w*\W*$"
        ),
        "checksum_before": contains_pattern(
            "before", rf"(?<![a-z])(?:{_CHECKSUM_PATTERN})\W*$"
        ),
        "placeholder_nearby": contains_pattern(
            F.concat_ws(" ", "before", "after"), _PLACEHOLDER_PATTERN
        ),
        "assigned": contains_pattern("before", r"""[=:]\s*["']?$"""),
    }
