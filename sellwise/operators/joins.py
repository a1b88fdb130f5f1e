"""Joins, with a broadcast only behind a measured size.

A lookup side is broadcast only after its actual size has been measured and
found below a limit (the session's broadcast threshold, capped); beyond the
limit the join shuffles both sides and adaptive execution splits partitions
of hot keys. Aggregated lookups are
checkpointed to the shared folder first, so the measurement and the join read
the same materialized rows and the lineage behind them is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellwise.session import work_dir

# Ceiling on the measured bytes of a broadcast lookup, whatever the session
# allows.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_FIXED_WIDTH = 8


def broadcast_limit(df: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` (0 when
    broadcasts are disabled with -1), capped at ``BROADCAST_LIMIT_BYTES``."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    text = str(raw).strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    number, unit = text, "b"
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix) and text[: -len(suffix)].strip().lstrip("-").isdigit():
            number, unit = text[: -len(suffix)], suffix
            break
    value = int(number) * units[unit]
    return 0 if value < 0 else min(value, BROADCAST_LIMIT_BYTES)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """Rows and data bytes of ``df``, measured with one aggregation.

    Strings count their UTF-8 length, other columns a fixed 8 bytes.
    """
    widths = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            widths.append(F.coalesce(F.octet_length(F.col(f"`{field.name}`")), F.lit(0)))
        else:
            widths.append(F.lit(_FIXED_WIDTH))
    row_width = widths[0]
    for w in widths[1:]:
        row_width = row_width + w
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_width).alias("b")).first()
    return int(row["n"]), int(row["b"] or 0)


def fits_broadcast(df: DataFrame, limit_bytes: int | None = None) -> bool:
    """True when the measured size of ``df`` is within ``limit_bytes``
    (default: ``broadcast_limit``). A zero limit skips the measurement."""
    limit = broadcast_limit(df) if limit_bytes is None else limit_bytes
    return limit > 0 and measured_size(df)[1] <= limit


def join_lookup(
    large: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    materialize: bool = False,
    limit_bytes: int | None = None,
) -> DataFrame:
    """Join ``large`` with a keyed ``lookup`` on ``keys``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (the
    join types that keep ``large`` on the streamed side). With ``null_safe`` a
    null key matches a null key, so null is a group of its own. With
    ``materialize`` the lookup is checkpointed before it is measured, which is
    right when it is an aggregate of a large input. Key columns appear once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if materialize:
        work_dir(lookup.sparkSession)
        lookup = lookup.checkpoint(eager=True)
    side = F.broadcast(lookup) if fits_broadcast(lookup, limit_bytes) else lookup
    if not null_safe:
        return large.join(side, list(keys), how)
    renamed = side.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[c for c in side.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        term = large[k].eqNullSafe(renamed[f"__key_{i}"])
        cond = term if cond is None else cond & term
    joined = large.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def with_region(
    sales: DataFrame,
    master: DataFrame,
    how: str = "inner",
    cols: Sequence[str] = ("regionname", "product", "yearweek", "qty"),
) -> DataFrame:
    """Attach region names to sales rows by exact ``regionid``.

    ``inner`` keeps matched rows, ``left`` also keeps sales of unknown
    regions under a null name, ``right`` also lists master rows without
    sales. The master is a small dimension table and is broadcast after its
    size is measured; ``right`` is built as the inner join plus the master
    rows whose region has no sales, found against the distinct sales regions,
    so the sales rows are never shuffled.
    """
    if how in ("inner", "left"):
        return join_lookup(sales, master, ["regionid"], how).select(*cols)
    if how != "right":
        raise ValueError(f"unsupported join type {how!r}")
    matched = join_lookup(sales, master, ["regionid"], "inner").select(*cols)
    sold = sales.where(F.col("regionid").isNotNull()).select("regionid").distinct()
    unsold = master.join(sold, ["regionid"], "left_anti")
    padding = [
        F.col(c) if c in unsold.columns else F.lit(None).cast("string").alias(c)
        for c in cols
    ]
    return matched.unionByName(unsold.select(*padding))


def with_promotions(
    volume: DataFrame,
    promos: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("regionid", "productgroup", "yearweek"),
) -> DataFrame:
    """Join weekly volume to promotions on region, product group and week.

    Both sides grow with the data, so this is a shuffle join on the three
    keys; adaptive execution splits a hot key's partition. Keys appear once.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    promo_cols = [c for c in promos.columns if c not in keys]
    return volume.join(promos.select(*keys, *promo_cols), list(keys), how)


def join_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Row counts of the inner and left equi-joins of ``left`` and ``right``
    on ``keys``, without building either join.

    Both sides are first reduced to one row per key with its multiplicity
    (combined map-side), so the join that follows is between two small key
    tables: inner rows are the sum over keys of the product of the two
    multiplicities, left rows add one for each unmatched left row. Null keys
    never match. Returns one row with ``{prefix}_inner`` and ``{prefix}_left``.
    """
    lk = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("__l"))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rk = right.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__r"))
    joined = lk.join(rk, list(keys), "left")
    return joined.agg(
        F.coalesce(F.sum(F.col("__l") * F.col("__r")), F.lit(0)).cast("long").alias(f"{prefix}_inner"),
        F.coalesce(F.sum(F.col("__l") * F.coalesce(F.col("__r"), F.lit(1))), F.lit(0))
        .cast("long")
        .alias(f"{prefix}_left"),
    )
