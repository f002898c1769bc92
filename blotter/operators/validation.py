"""Validation, quarantine and ingest of the raw offense extract.

Rules checked per raw row:

* ``bad_first_occurrence`` / ``bad_reported_date`` -- the time text does not
  parse (see :func:`blotter.functions.timestamps.parse_time_text`);
* ``code_mismatch`` -- the (code, extension) pair is missing from the code
  lookup, or the row's type or category differs from the lookup's (NULL
  differs from a value);
* ``unknown_neighborhood`` -- a non-NULL neighborhood that matches no lookup
  slug exactly;
* ``bad_location`` -- a NaN coordinate, or both coordinates exactly zero.

Ingest also sets aside ``conflicting_versions``: offense ids exported with
more than one distinct full row.

Plan shape: both lookups are tiny and size-checked, so they join by
broadcast (no shuffle of the extract).  Exact repeats are removed by an
all-column aggregate that combines map-side first, so even a huge group of
identical copies shrinks to one row before any shuffle; the per-offense
version count is an aggregate over distinct rows joined back to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schema as S
from blotter.functions.geo import bad_location
from blotter.functions.keys import slug_key
from blotter.functions.timestamps import parse_time_text
from blotter.session import small_side

RULES = [
    "bad_first_occurrence",
    "bad_reported_date",
    "code_mismatch",
    "unknown_neighborhood",
    "bad_location",
]
CONFLICT = "conflicting_versions"
REASONS = RULES + [CONFLICT]

# Rows of one offense beyond which they are combined before they are brought together.
CROWD_ROWS = 100_000


def _code_lookup(codes: DataFrame) -> DataFrame:
    return small_side(
        codes.select(
            F.col("offense_code").alias("_lk_code"),
            F.col("offense_code_extension").alias("_lk_ext"),
            F.col("offense_type_id").alias("_lk_type"),
            F.col("offense_category_id").alias("_lk_category"),
            F.col("offense_type_name").alias("_lk_type_name"),
            F.col("offense_category_name").alias("_lk_category_name"),
        )
    )


def _join_codes(df: DataFrame, codes: DataFrame) -> DataFrame:
    lk = _code_lookup(codes)
    cond = (df["offense_code"] == lk["_lk_code"]) & (df["offense_code_extension"] == lk["_lk_ext"])
    return df.join(lk, cond, "left")


def _join_neighborhoods(df: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    lk = small_side(neighborhoods.select(F.col("neighborhood_id").alias("_lk_nbhd")))
    return df.join(lk, df["neighborhood_id"] == lk["_lk_nbhd"], "left")


# Parsed time columns carried from validation to the offense rows, so each
# row's time text is parsed once.
PARSED_TIMES = {"first_occurrence_date": "_t_first", "reported_date": "_t_reported"}


def rule_flags(
    raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame, keep_parsed: bool = False
) -> DataFrame:
    """The raw rows with one boolean column per rule (never NULL).

    With ``keep_parsed`` the parsed first-occurrence and report times are
    kept as extra columns for :func:`to_offense_rows`.
    """
    df = _join_neighborhoods(_join_codes(raw, codes), neighborhoods)
    parsed = df.select("*", *[parse_time_text(c).alias(a) for c, a in PARSED_TIMES.items()])
    flags: dict[str, Column] = {
        "bad_first_occurrence": F.col("_t_first").isNull(),
        "bad_reported_date": F.col("_t_reported").isNull(),
        "code_mismatch": F.col("_lk_code").isNull()
        | ~F.col("offense_type_id").eqNullSafe(F.col("_lk_type"))
        | ~F.col("offense_category_id").eqNullSafe(F.col("_lk_category")),
        "unknown_neighborhood": F.col("neighborhood_id").isNotNull() & F.col("_lk_nbhd").isNull(),
        "bad_location": bad_location("geo_lon", "geo_lat"),
    }
    extra = [F.col(a) for a in PARSED_TIMES.values()] if keep_parsed else []
    return parsed.select(*[F.col(c) for c in raw.columns], *[v.alias(k) for k, v in flags.items()], *extra)


def validation_counts(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """``rule, violations``: raw rows breaking each rule, all five rules present."""
    flagged = rule_flags(raw, codes, neighborhoods)
    wide = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in RULES])
    return wide.unpivot([], RULES, "rule", "violations").select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def distinct_versions(raw: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Distinct full rows with ``copies`` (exact repeats) and ``versions`` per offense id.

    ``carried`` columns tell about a row without being part of it; the largest value counts.

    The all-column aggregate runs partially on the map side, so however many
    copies of one row exist they collapse before the shuffle; only distinct
    rows are counted per offense.  NaN equals NaN and NULL equals NULL when
    rows are compared.
    """
    cols = [c for c in raw.columns if c not in carried]
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"), *[F.max(c).alias(c) for c in carried])
    # Versions are counted with a map-side-combined aggregate and joined back
    # rather than with a window, so an offense id with a huge number of
    # versions is split across tasks by adaptive skew-join handling instead
    # of landing in one window partition.  The null-safe key keeps every row.
    # Both uses keep ``copies``, so that Spark scans and shuffles the extract once.
    versions = distinct.groupBy(F.col("offense_id").alias("_vid")).agg(
        F.count_if(F.col("copies") > 0).alias("versions")
    )
    joined = distinct.join(versions, distinct["offense_id"].eqNullSafe(versions["_vid"]), "inner")
    return joined.select(*cols, "copies", "versions", *carried)


def classify(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Distinct raw rows with ``copies``, ``versions`` and their ``reasons`` array.

    An empty ``reasons`` array means the row is loadable.
    """
    return _with_reasons(rule_flags(distinct_versions(raw), codes, neighborhoods, keep_parsed=True))


def classify_checked(checked: DataFrame) -> DataFrame:
    """Like :func:`classify`, for rows that :func:`rule_flags` checked in parts, parsed times kept."""
    return _with_reasons(distinct_versions(checked, [*RULES, *PARSED_TIMES.values()]))


def _with_reasons(flagged: DataFrame) -> DataFrame:
    reasons = F.array_compact(
        F.array(
            *[F.when(F.col(r), F.lit(r)) for r in RULES],
            F.when(F.col("versions") > 1, F.lit(CONFLICT)),
        )
    )
    return flagged.select(*S.RAW_COLUMNS, "copies", "versions", reasons.alias("reasons"), *PARSED_TIMES.values())


def quarantine(classified: DataFrame) -> DataFrame:
    """Distinct raw rows that break a rule or conflict, with ``reasons`` in rule order."""
    return classified.where(F.size("reasons") > 0).select(*S.RAW_COLUMNS, "reasons")


def to_offense_rows(df: DataFrame) -> DataFrame:
    """Parse the three time columns and add ``occurred_year`` / ``occurred_month``.

    Times already parsed during validation are reused rather than parsed again.
    """
    def parsed_time(c: str) -> Column:
        carried = PARSED_TIMES.get(c)
        return F.col(carried) if carried in df.columns else parse_time_text(c)

    parsed = [parsed_time(c).alias(c) if c in S.TIME_COLUMNS else F.col(c) for c in S.RAW_COLUMNS]
    out = df.select(*parsed)
    return out.select(
        "*",
        F.year(S.TIME).alias("occurred_year"),
        F.month(S.TIME).alias("occurred_month"),
    )


def loadable(classified: DataFrame) -> DataFrame:
    """The offense table: one row per offense id whose rows agree and break no rule."""
    return to_offense_rows(classified.where(F.size("reasons") == 0))


def agreed_rows(raw: DataFrame) -> DataFrame:
    """One row for each offense id whose rows are all identical.

    They are identical when the smallest equals the largest.  Both are combined on the
    map side, so copies collapse before the extract's only shuffle.
    """
    row = F.struct(*raw.columns)
    ends = raw.groupBy("offense_id").agg(F.min(row).alias("row"), F.max(row).alias("last"))
    return ends.where(F.col("row").eqNullSafe(F.col("last"))).select("row.*")


def agreed_rows_in_ranges(raw: DataFrame) -> DataFrame:
    """The rows of :func:`agreed_rows` in ranges of offense ids, as a stored table wants them.

    The shuffle that brings an offense's rows together also deals out the ranges.  The
    few offenses with very many rows are combined on the map side first, so that
    none of them fills a task.
    """
    counts = raw.groupBy(F.col("offense_id").alias("_crowded")).agg(F.count("*").alias("_rows"))
    crowded = F.broadcast(counts.where(F.col("_rows") > CROWD_ROWS).select("_crowded"))
    same = F.col("offense_id").eqNullSafe(F.col("_crowded"))
    others = raw.join(crowded, same, "left_anti").repartitionByRange("offense_id")
    return agreed_rows(others).unionByName(agreed_rows(raw.join(crowded, same, "left_semi")))


def offense_table(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame, in_ranges: bool = False) -> DataFrame:
    """The ingested offense table, computed lazily from the raw extract; ``in_ranges`` of ids if it is to be stored."""
    agreed = agreed_rows_in_ranges(raw) if in_ranges else agreed_rows(raw)
    flagged = rule_flags(agreed, codes, neighborhoods, keep_parsed=True)
    return to_offense_rows(flagged.where(~F.greatest(*RULES)))


def quarantine_table(raw: DataFrame, codes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """The quarantine, computed lazily from the raw extract."""
    return quarantine(classify(raw, codes, neighborhoods))


def dedupe(raw: DataFrame) -> DataFrame:
    """One row per distinct full row (partial aggregation removes repeats map-side)."""
    return raw.dropDuplicates()


def conflicting_rows(raw: DataFrame) -> DataFrame:
    """Offense ids with several distinct full rows: ``versions``, ``rows``, ``changed_columns``.

    A column changed when its values are not all equal across the id's rows:
    differing min and max, or a mix of NULL and non-NULL.
    """
    cols = [c for c in raw.columns if c != "offense_id"]
    conflicted = distinct_versions(raw).where(F.col("versions") > 1)
    aggs = [
        F.count(F.lit(1)).alias("versions"),
        F.sum("copies").cast("bigint").alias("rows"),
    ]
    for c in cols:
        aggs += [
            F.min(c).alias(f"_min_{c}"),
            F.max(c).alias(f"_max_{c}"),
            F.count(c).alias(f"_n_{c}"),
        ]
    per_id = conflicted.groupBy("offense_id").agg(*aggs)
    changed = [
        F.when(
            ~F.col(f"_min_{c}").eqNullSafe(F.col(f"_max_{c}"))
            | ((F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("versions"))),
            F.lit(c),
        )
        for c in cols
    ]
    return per_id.select(
        "offense_id", "versions", "rows", F.array_compact(F.array(*changed)).alias("changed_columns")
    )


def code_problems(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct (offense, code pair, type, category) rows failing the code lookup.

    ``problem`` is the first of ``unknown_code``, ``type_mismatch``,
    ``category_mismatch``.  Failures are filtered before the distinct, so
    only the rare failing rows reach the shuffle.
    """
    keys = ["offense_id", "offense_code", "offense_code_extension", "offense_type_id", "offense_category_id"]
    df = _join_codes(raw.select(*keys), codes)
    problem = (
        F.when(F.col("_lk_code").isNull(), F.lit("unknown_code"))
        .when(~F.col("offense_type_id").eqNullSafe(F.col("_lk_type")), F.lit("type_mismatch"))
        .when(~F.col("offense_category_id").eqNullSafe(F.col("_lk_category")), F.lit("category_mismatch"))
    )
    return df.select(*keys, problem.alias("problem")).where(F.col("problem").isNotNull()).distinct()


def unknown_neighborhoods(raw: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Raw neighborhood values matching no lookup slug, with rows and a likely match.

    Values are counted first (partial aggregation collapses hot values
    map-side), so the lookup joins only run over distinct values.
    """
    counted = (
        raw.where(F.col("neighborhood_id").isNotNull())
        .groupBy("neighborhood_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    ids = small_side(neighborhoods.select(F.col("neighborhood_id").alias("_lk")))
    unknown = counted.join(ids, counted["neighborhood_id"] == ids["_lk"], "left_anti")
    candidates = small_side(neighborhoods.select(F.col("neighborhood_id").alias("matches")))
    return unknown.join(
        candidates, slug_key(unknown["neighborhood_id"]) == candidates["matches"], "left"
    ).select("neighborhood_id", "rows", "matches")


def enrich_with_codes(raw: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach type and category names from the code lookup to every raw row."""
    df = _join_codes(raw.select("offense_id", "offense_code", "offense_code_extension"), codes)
    return df.select(
        "offense_id",
        "offense_code",
        "offense_code_extension",
        F.col("_lk_type_name").alias("offense_type_name"),
        F.col("_lk_category").alias("lookup_category_id"),
        F.col("_lk_category_name").alias("offense_category_name"),
    )


def geo_outliers(raw: DataFrame) -> DataFrame:
    """Distinct (offense_id, lon, lat) with unusable coordinates and the ``problem``.

    ``nan`` (either is NaN), else ``zero`` (both 0.0), else ``partial``
    (exactly one NULL).  Both NULL is a hidden location, not an outlier.
    """
    lon, lat = F.col("geo_lon"), F.col("geo_lat")
    nan = F.coalesce(F.isnan(lon), F.lit(False)) | F.coalesce(F.isnan(lat), F.lit(False))
    problem = (
        F.when(nan, F.lit("nan"))
        .when((lon == 0.0) & (lat == 0.0), F.lit("zero"))
        .when(lon.isNull() != lat.isNull(), F.lit("partial"))
    )
    return (
        raw.select("offense_id", "geo_lon", "geo_lat", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
        .distinct()
    )
