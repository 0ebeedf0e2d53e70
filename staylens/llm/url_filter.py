"""URL filtering for crawled pages, using only built-in DataFrame functions.

Allow and block rules are applied first. The pages they match also seed trust propagation over the host link graph
(``link_trust``), which classifies the unmatched pages.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.link_trust import propagate_trust
from staylens.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"

# Captures the host in an anchor's href. Relative links stay on the same host. The lookbehind skips "data-href".
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<![\w-])href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for pages on a lowercase ``host`` or its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule's host and path, concatenated."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and host ``trust`` and ``distrust``.

    ``pages`` has ``page_id``, ``url`` and ``html``. The longest matching rule applies, and block rules win ties.
    An unmatched page is blocked if its host's distrust reaches ``threshold`` and exceeds its trust.

    A host is seeded with the fractions of its pages that rules allow and block. Rules are inlined in the query plan,
    so pass long lists of known hosts as additional ``seeds`` (see ``propagate_trust``) instead.

    A null URL or one without ``://`` has an empty host and path, no scores, and is allowed. Null HTML has no links.
    Classification is per row, so null and duplicate ids pass through.
    """
    host = _lower_ascii(_extract_url_part(1)).alias("host")
    urls = pages.select("page_id", host, _extract_url_part(2).alias("path"))
    decisions = urls.select("*", _match_rule(rules).alias("decision")).select(
        *urls.columns, "decision.*"
    )

    rates = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int"))
        for verdict in (ALLOW, BLOCK)
    )
    rule_seeds = (
        decisions.where(F.col("host") != "")
        .groupBy("host")
        .agg(*rates)
        .toDF("host", "trust", "distrust")
    )
    all_seeds = (
        rule_seeds
        if seeds is None
        else rule_seeds.unionByName(seeds.select(*rule_seeds.columns))
    )
    scores = propagate_trust(extract_host_links(pages), all_seeds)

    scored = salted_join(decisions, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and ``target`` hosts from anchor tags, with one row per page containing the link."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_HREF_HOST_PATTERN)))
    links = pages.select(
        _lower_ascii(_extract_url_part(1)).alias("source"),
        F.explode_outer(targets).alias("target"),
    )
    valid_links = links.where((F.col("source") != "") & F.col("target").isNotNull())
    return valid_links.withColumn("target", _lower_ascii(F.col("target")))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(rules: Sequence[Rule]) -> Column:
    """Return the highest-precedence ``rule`` matching ``host`` and ``path`` with its ``verdict``, or null if none."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    )
    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))
