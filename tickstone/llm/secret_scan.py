"""Detect credentials and distinguish live secrets from examples by their number of distinct owners.

A key from a tutorial appears under many owners, while a leaked key appears under only one, however often
that owner repeats it. The scan uses only built-in Spark expressions, and candidate values are hashed
before they leave the task that read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstone.llm.corpus import stored, sanitize_text
from tickstone.llm.grouping import salted_join


@dataclass(frozen=True)
class SecretKind:
    """A regex whose capture group ``value_group`` is a candidate secret if it has at least ``min_length`` characters."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_KINDS = (
    SecretKind("assign", _ASSIGNMENT_PATTERN, value_group=2, min_length=8),
    SecretKind("access", r"AKIA[A-Z0-9]{12,}"),
    SecretKind("hex", r"[0-9a-f]{32,}"),
)
# Documented formats: provider-prefixed tokens, bearer tokens, passwords in URLs and PEM private keys.
EXTENDED_KINDS = (
    SecretKind(
        "provider",
        r"(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    SecretKind("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", 1),
    SecretKind("url", r"://[^\s:/@]++:([^\s/@]{6,}+)@", 1),
    SecretKind(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)-----END",
        1,
    ),
)

# Keywords that identify a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
)
_MIN_DISTINCT_CHARACTERS = 5


def scan_secrets(
    docs: DataFrame,
    repository: Column,
    owner: Column,
    kinds: tuple[SecretKind, ...] = BASE_KINDS + EXTENDED_KINDS,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset and then ``kinds`` order.

    Each kind is matched independently, using leftmost non-overlapping matches. A finding holds the match's
    ``start`` and ``end`` (code points, end exclusive), its ``kind``, the SHA-256 of its value as ``secret``, the
    corpus-wide counts of distinct ``owners`` and ``repositories`` with that value, and a ``verdict``:

    - ``example``: at least ``example_owners`` owners, or multiple owners and at least ``example_repositories`` repos;
    - ``placeholder``: contains a placeholder keyword or has very few distinct characters;
    - ``live``: exactly one owner;
    - ``shared``: multiple owners, but below the example thresholds.

    Null or empty text has no findings. Null owners count as a single owner, and an owner's null repositories as a
    single repository. Duplicate rows and rows with a null id get their own findings without inflating owner counts.
    """
    text_df = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        repository.alias("repository"),
        owner.alias("owner"),
    )
    scanned_df = stored(
        _with_matches(text_df, kinds).withColumn("row", F.monotonically_increasing_id())
    )
    candidates_df = stored(_locate_candidates(scanned_df))
    ownership_df = (
        candidates_df.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
        .groupBy("secret")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    n_owners = F.col("owners")
    n_repositories = F.col("repositories")
    verdict = (
        F.when(
            (n_owners >= example_owners)
            | ((n_owners > 1) & (n_repositories >= example_repositories)),
            "example",
        )
        .when(F.col("stand_in"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    kind_name = F.lit([kind.name for kind in kinds])[F.col("rank")]
    finding = F.struct(
        "start",
        "rank",
        "end",
        kind_name.alias("kind"),
        "secret",
        n_owners,
        n_repositories,
        verdict.alias("verdict"),
    )
    sorted_findings = F.transform(
        F.array_sort(F.collect_list(finding)), lambda x: x.dropFields("rank")
    )
    findings_df = (
        salted_join(candidates_df, ownership_df, "secret", "row")
        .groupBy("row")
        .agg(sorted_findings.alias("findings"))
    )
    result_df = scanned_df.select("row", "doc_id").join(findings_df, "row", "left")
    return result_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _with_matches(text_df: DataFrame, kinds: tuple[SecretKind, ...]) -> DataFrame:
    """Replace ``text`` with a ``matches`` array, recording each match's gap from the previous one of the same kind."""
    match_cols = {
        f"found_{rank}": F.regexp_extract_all("text", F.lit(kind.pattern), 0)
        for rank, kind in enumerate(kinds)
    }
    matches = F.concat(
        *(
            _build_match_structs(F.col(f"found_{rank}"), rank, kind)
            for rank, kind in enumerate(kinds)
        )
    )
    return text_df.withColumns(match_cols).select(
        "doc_id", "repository", "owner", matches.alias("matches")
    )


def _build_match_structs(matches: Column, rank: int, kind: SecretKind) -> Column:
    def build_struct(match: Column, gap: Column) -> Column:
        value = F.regexp_extract(match, kind.pattern, kind.value_group)
        has_few_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            F.when(F.length(value) >= kind.min_length, F.sha2(value, 256)).alias(
                "secret"
            ),
            (value.rlike(_PLACEHOLDER_PATTERN) | has_few_distinct_chars).alias(
                "stand_in"
            ),
        )

    gaps = F.slice(F.split("text", kind.pattern), 1, F.size(matches))
    return F.when(
        F.size(matches) > 0, F.zip_with(matches, gaps, build_struct)
    ).otherwise(F.array())


def _locate_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per candidate secret. Matches that are too short contribute to offsets before being dropped."""
    matches_df = scanned_df.select(
        "row", "repository", "owner", F.posexplode("matches").alias("number", "match")
    )
    cumulative_window = Window.partitionBy("row", "rank").orderBy("number")
    return (
        matches_df.select("row", "repository", "owner", "number", "match.*")
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .where(F.col("secret").isNotNull())
        .drop("number", "gap", "length")
    )
