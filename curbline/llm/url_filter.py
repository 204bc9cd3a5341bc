"""URL filtering with a small set of allow/block rules, followed by a blocklist of any size."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm.documents import unpack_rows, pack_row
from curbline.operators.bloom import BlockedBloomFilter
from curbline.operators.joins import BROADCAST_THRESHOLD_BYTES
from curbline.storage.workspace import staged

ALLOW = "allow"
BLOCK = "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a lower-case host and its subdomains, limited to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lower-cased. The result is empty if there is no ``://``.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty without ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, ``www.``, default ports, trailing dots and slashes, the
    fragment and tracking parameters, and sorts the remaining parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    path_and_query = F.concat_ws("?", F.rtrim(url_path(url), F.lit("/")), query)
    return F.concat(F.nullif(host, F.lit("")), path_and_query)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url``, ``suspected``, ``listed``.

    Both inputs need a ``url``. The longest matching rule applies, and block rules win ties. If none
    matches, a page is blocked when its canonical URL is ``listed``. A Bloom filter of the blocklist,
    capped at ``max_filter_bytes``, rules out most pages without a shuffle. Only ``suspected`` pages
    are shuffled into a hash join with the blocklist, which removes the false positives.

    A null URL, or one without ``://``, has an empty host and path, is never listed and is allowed.
    Such URLs and duplicates in the blocklist have no effect. Each input row produces one output row
    with its other columns intact, so duplicate pages are preserved.
    """
    url = F.col("url").cast("string")
    canonical = canonical_url(url).alias("canonical_url")
    blocked_urls = staged(blocklist.select(canonical).distinct())
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical_url", bits_per_url, max_filter_bytes
    )

    url_columns = [url_host(url).alias("host"), url_path(url).alias("path"), canonical]
    probed_pages = bloom.probe(
        pages.select(pack_row(), *url_columns), "canonical_url", "suspected"
    )
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    checked_pages = (
        probed_pages.filter("suspected")
        .join(blocklist_lookup, "canonical_url", "left")
        .unionByName(probed_pages.filter(~F.col("suspected")), allowMissingColumns=True)
        .fillna({"listed": False})
        .withColumn("rule", _longest_matching_rule(rules))
    )
    return unpack_rows(
        checked_pages,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce(
            "rule.verdict", F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
        ),
        **{name: F.col(name) for name in ("canonical_url", "suspected", "listed")},
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def evaluate_rule(rule: UrlRule) -> Column:
        decision = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(rule.fits(F.col("host"), F.col("path")), decision)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return F.coalesce(
        *map(evaluate_rule, sorted_rules),
        F.lit(None).cast("struct<name:string,verdict:string>"),
    )
