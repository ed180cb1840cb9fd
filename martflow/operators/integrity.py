"""Integrity checks of the star: repeated keys and rows, orphan keys,
impossible hours, label variants, row-level quarantine, reconciliation.

All are aggregates with map-side combine or broadcast joins of small,
size-checked key sets; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.dates import date_from_parts
from martflow.functions.labels import clean_category
from martflow.session import bounded_broadcast, staged

# The row-level rules of the sales fact, in reporting order.
FACT_NOT_NULL = ("customer_key", "item_key", "time_key", "quantity", "unit_price", "total_price")
FACT_POSITIVE = ("quantity", "unit_price", "total_price")


def duplicate_keys(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
    """Non-NULL keys (the first column by default) found in two or more rows:
    ``copies`` = rows, ``versions`` = distinct whole rows among them."""
    key = key or df.columns[0]
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("versions"))
        .where(F.col("copies") >= 2)
        .select(F.lit(table).alias("table_name"), "key_value", "copies", "versions")
    )


def _repeated_hashes(df: DataFrame) -> DataFrame:
    """The hashes (``row_hash``) that two or more rows of ``df`` have."""
    hashes = df.select(F.xxhash64(*df.columns).alias("row_hash"))
    repeated = hashes.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select("row_hash")
    return staged(repeated, "repeated-hashes")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows occurring two or more times, with ``copies``;
    NULL equals NULL here.

    Most rows are unique, so hashes are counted first: only rows that share a
    hash are then grouped by all their columns."""
    hashed = df.withColumn("row_hash", F.xxhash64(*df.columns))
    candidates = hashed.join(bounded_broadcast(_repeated_hashes(df)), "row_hash", "left_semi")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def impossible_hours(dim_time: DataFrame) -> DataFrame:
    """Hour rows whose year, month or day is NULL or that name no real date."""
    return dim_time.where(date_from_parts("year", "month", "day").isNull()).select(
        "time_key", "year", "month", "day", "date"
    )


def label_variants(dim_item: DataFrame) -> DataFrame:
    """Each (cleaned category, raw label) pair with the number of item rows."""
    return dim_item.groupBy(clean_category("desc").alias("item_category"), "desc").agg(
        F.count(F.lit(1)).alias("items")
    )


def orphan_keys(fact: DataFrame, column: str, dimension: DataFrame, dim_key: str) -> DataFrame:
    """For one fact key column: NULL lines, lines whose key matches no
    dimension row, and the number of such keys.

    The fact column is first reduced to (key, lines) with map-side combine, so
    the join sees one row per distinct key, not one per line."""
    per_key = fact.groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_lines"))
    known = dimension.where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias("_k")).distinct()
    known = known.withColumn("_known", F.lit(True))
    joined = per_key.join(bounded_broadcast(known), "_k", "left")
    orphan = F.col("_k").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_lines"))), F.lit(0)).alias("null_lines"),
        F.coalesce(F.sum(F.when(orphan, F.col("_lines"))), F.lit(0)).alias("orphan_lines"),
        F.count_if(orphan).alias("orphan_keys"),
    ).select(F.lit(column).alias("key_column"), "*")


def rule_reasons(not_null=FACT_NOT_NULL, positive=FACT_POSITIVE) -> F.Column:
    """Names of every broken row rule, in rule order, as an array."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in not_null]
    checks += [F.when(~(F.col(c) > 0) | F.col(c).isNull(), F.lit(f"negative_{c}")) for c in positive]
    return F.array_compact(F.array(*checks))


def with_reasons(fact: DataFrame) -> DataFrame:
    """Every line with the array of rules it breaks (empty when clean)."""
    return fact.withColumn("reasons", rule_reasons())


def quarantined(fact: DataFrame) -> DataFrame:
    """Lines breaking at least one row rule, with the reasons."""
    return with_reasons(fact).where(F.size("reasons") > 0)


def clean(fact: DataFrame) -> DataFrame:
    """Lines that break no row rule, with the fact's own columns."""
    return with_reasons(fact).where(F.size("reasons") == 0).drop("reasons")


def reconcile(fact: DataFrame, dim_item: DataFrame, dim_time: DataFrame, summary: DataFrame) -> DataFrame:
    """Fact totals beside the totals of ``summary``, and the extra lines the
    joins add: 0 with unique dimension keys, and for an empty fact."""

    def copies(dimension: DataFrame, key: str, name: str) -> DataFrame:
        return bounded_broadcast(
            dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)
        )

    lines = (
        fact.select("item_key", "time_key", "quantity", "total_price")
        .join(copies(dim_item, "item_key", "_items"), "item_key", "left")
        .join(copies(dim_time, "time_key", "_hours"), "time_key", "left")
    )
    times = F.coalesce("_items", F.lit(1)) * F.coalesce("_hours", F.lit(1))
    of_fact = lines.agg(
        F.sum("total_price").alias("fact_value"),
        F.sum("quantity").alias("fact_goods"),
        F.coalesce(F.sum(times - 1), F.lit(0)).alias("extra_lines"),
    )
    of_summary = summary.agg(
        F.sum("total_transaction_value").alias("summary_value"), F.sum("total_goods_sold").alias("summary_goods")
    )
    # One row each.
    return of_fact.join(of_summary, F.lit(True)).select(
        "fact_value", "fact_goods", "summary_value", "summary_goods", "extra_lines"
    )


def price_mismatches(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Per cleaned category (NULL a group): lines whose total equals
    quantity x unit price, lines below it (discounts), above it (overcharges),
    lines where a part is NULL, and the total discount given."""
    categories = dim_item.select("item_key", clean_category("desc").alias("item_category"))
    lines = fact.select("item_key", "quantity", "unit_price", "total_price").join(
        bounded_broadcast(categories), "item_key", "left"
    )
    listed = F.col("quantity").cast("bigint") * F.col("unit_price").cast("bigint")
    total = F.col("total_price").cast("bigint")
    return lines.groupBy("item_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(total == listed).alias("exact_lines"),
        F.count_if(total < listed).alias("discounted_lines"),
        F.count_if(total > listed).alias("overcharged_lines"),
        F.count_if(total.isNull() | listed.isNull()).alias("incomplete_lines"),
        F.coalesce(F.sum(F.when(total < listed, listed - total)), F.lit(0)).cast("bigint").alias("discount_value"),
    )


def contact_profile(customers: DataFrame) -> DataFrame:
    """Quality of customer contact data, one row per check: ``check``,
    ``rows`` (dim_customer rows failing it) and ``share`` (percent of rows).

    Checks: no contact number (NULL or no digits); several numbers in one
    field (`` / ``-separated); a number shared with another customer key
    (compared on digits only); no national id; a national id written with
    dashes; a national id whose digits are not 13 long."""
    digits = F.regexp_replace(F.col("contact_no"), r"[^0-9]", "")
    nid_digits = F.regexp_replace(F.col("nid"), r"[^0-9]", "")
    rows = customers.select(
        "customer_key",
        "contact_no",
        "nid",
        F.when(F.length(digits) > 0, digits).alias("_contact"),
        F.when(F.length(nid_digits) > 0, nid_digits).alias("_nid"),
    )
    # Rows of each number, and whether two customers hold it: its smallest key differs from its largest.
    shared = (
        rows.where(F.col("_contact").isNotNull())
        .groupBy("_contact")
        .agg(F.count(F.lit(1)).alias("rows"), (F.min("customer_key") != F.max("customer_key")).alias("shared"))
        .agg(F.coalesce(F.sum(F.when(F.col("shared"), F.col("rows"))), F.lit(0)).alias("shared_contact"))
    )
    checks = [
        ("missing_contact", F.col("_contact").isNull()),
        ("several_numbers", F.coalesce(F.col("contact_no").contains(" / "), F.lit(False))),
        ("shared_contact", None),
        ("missing_nid", F.col("_nid").isNull()),
        ("dashed_nid", F.coalesce(F.col("nid").contains("-"), F.lit(False))),
        ("nid_not_13_digits", F.col("_nid").isNotNull() & (F.length("_nid") != 13)),
    ]
    own = [F.count_if(c).alias(name) for name, c in checks if c is not None]
    counts = rows.agg(F.count(F.lit(1)).alias("_n"), *own).join(shared, F.lit(True))  # one row each
    entries = [
        F.struct(
            F.lit(name).alias("check"),
            F.col(name).alias("rows"),
            F.coalesce(F.try_divide(F.col(name).cast("double"), F.col("_n").cast("double")) * 100, F.lit(0.0)).alias("share"),
        )
        for name, _ in checks
    ]
    return counts.select(F.inline(F.array(*entries)))


def payment_type_variants(dim_payment: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw payment types that fold into the same normalised type (outer
    spaces trimmed, lower case), with the payment methods and sale lines
    carrying each raw spelling. Only types with two or more spellings are
    returned. Lines are counted per payment key first, so the join sees one
    row per key."""
    normalised = F.lower(F.trim(F.col("trans_type"), F.lit(" ")))
    methods = dim_payment.where(F.col("trans_type").isNotNull()).select(
        "payment_key", "trans_type", normalised.alias("payment_type")
    )
    lines = fact.groupBy("payment_key").agg(F.count(F.lit(1)).alias("_lines"))
    per_spelling = (
        methods.join(lines, "payment_key", "left")
        .groupBy("payment_type", "trans_type")
        .agg(
            F.count(F.lit(1)).alias("methods"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        )
    )
    spellings = per_spelling.groupBy("payment_type").agg(F.count(F.lit(1)).alias("_spellings"))
    return per_spelling.join(spellings, "payment_type").where(F.col("_spellings") >= 2).drop("_spellings")


def unit_mismatches(fact: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Per cleaned category (NULL a group): sale lines whose free-text unit
    is missing, equals the item's unit (outer spaces and case ignored),
    differs from it, or has no item unit to compare with. A duplicated item
    key repeats the line, as in the summary's join."""
    items = dim_item.select(
        "item_key",
        clean_category("desc").alias("item_category"),
        F.lower(F.trim(F.col("unit"), F.lit(" "))).alias("_item_unit"),
    )
    lines = fact.select("item_key", F.lower(F.trim(F.col("unit"), F.lit(" "))).alias("_unit")).join(
        bounded_broadcast(items), "item_key", "left"
    )
    return lines.groupBy("item_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_unit").isNull()).alias("missing_unit"),
        F.count_if(F.col("_unit") == F.col("_item_unit")).alias("same_unit"),
        F.count_if(F.col("_unit") != F.col("_item_unit")).alias("other_unit"),
        F.count_if(F.col("_unit").isNotNull() & F.col("_item_unit").isNull()).alias("no_item_unit"),
    )
