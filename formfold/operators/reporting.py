"""Reports over the published order, line and part tables.

Every report is a function of DataFrames.  Joins between orders and lines
first reduce the line side to one row per order number (partial aggregation
on the map side), so the join shuffles one row per order instead of every
line, and a header published from two files still pairs with each of its
lines, as the pairing semantics require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from formfold.functions.values import is_blank, round_money

CONVENTIONAL_PAY_TYPES = ("CUST", "INTR", "WARR")

ORDER_COLUMNS = ["ro_number", "vin", "vehicle_year", "make", "model", "color",
                 "license_plate", "miles_in", "miles_out", "service_advisor",
                 "total_labor", "total_parts", "total_misc", "total_charges",
                 "total_discounts", "sales_tax", "total_due", "source_file"]


# --------------------------------------------------------------------------- helpers

def _per_order(lines: DataFrame, **sums) -> DataFrame:
    """One row per ro_number with the given sums over its lines (NULL if all NULL)."""
    aggs = [F.sum(col).alias(name) for name, col in sums.items()]
    return lines.groupBy("ro_number").agg(*aggs)


def _by_value_desc(col: str):
    return F.col(col).desc_nulls_last()


# --------------------------------------------------------------------------- listings

def order_summary(orders: DataFrame) -> DataFrame:
    """Every order with vehicle, advisor and the two headline totals, by order number."""
    return (orders.select("ro_number", "vehicle_year", "make", "model", "service_advisor",
                          "total_charges", "total_due")
            .orderBy("ro_number"))


def all_orders(orders: DataFrame) -> DataFrame:
    """Every column of every order, by order number."""
    return orders.select(*ORDER_COLUMNS).orderBy("ro_number")


def customer_pay_lines(lines: DataFrame) -> DataFrame:
    """Service lines paid by the customer (pay type exactly 'CUST')."""
    return lines.where(F.col("pay_type") == "CUST")


def identified_parts(parts: DataFrame) -> DataFrame:
    """Part rows that carry a part number ('' counts as present)."""
    return parts.where(F.col("part_number").isNotNull())


def top_orders_by_due(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k orders with the highest amount due; ties by order number, then file."""
    return (orders.where(F.col("total_due").isNotNull())
            .select("ro_number", "source_file", "service_advisor", "total_due")
            .orderBy(F.col("total_due").desc(), "ro_number", "source_file")
            .limit(k))


# --------------------------------------------------------------------------- order/line joins

def revenue_by_advisor(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer-pay revenue and distinct orders per service advisor, highest first."""
    per_order = _per_order(lines.where(F.col("pay_type") == "CUST"),
                           revenue=F.col("line_subtotal"))
    return (orders.select("ro_number", "service_advisor")
            .join(per_order, "ro_number")
            .groupBy("service_advisor")
            .agg(F.count_distinct("ro_number").alias("num_ros"),
                 round_money(F.sum("revenue")).alias("customer_revenue"))
            .orderBy(_by_value_desc("customer_revenue")))


def revenue_by_make_model(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct orders and summed line value per vehicle make and model."""
    per_order = _per_order(lines, value=F.col("line_subtotal"))
    return (orders.select("ro_number", "make", "model")
            .join(per_order, "ro_number")
            .groupBy("make", "model")
            .agg(F.count_distinct("ro_number").alias("num_ros"),
                 round_money(F.sum("value")).alias("total_value"))
            .orderBy(_by_value_desc("total_value")))


def warranty_share_by_make(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Share of line value paid under warranty, per make."""
    per_order = _per_order(
        lines, value=F.col("line_subtotal"),
        warranty=F.when(F.col("pay_type") == "WARR", F.col("line_subtotal")))
    summed = (orders.select("ro_number", "make")
              .join(per_order, "ro_number")
              .groupBy("make")
              .agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("tv"),
                   F.coalesce(F.sum("warranty"), F.lit(0.0)).alias("wv")))
    return summed.select(
        "make",
        round_money(F.col("tv")).alias("total_value"),
        round_money(F.col("wv")).alias("warranty_value"),
        F.when(F.col("tv") != 0, F.round(F.col("wv") / F.col("tv"), 4)).alias("share"))


def zero_total_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders with a zero header total whose lines still carry work value."""
    zero = orders.where(F.col("total_charges") == 0).select("ro_number", "source_file")
    per_order = (lines.join(zero.select("ro_number"), "ro_number", "left_semi")
                 .groupBy("ro_number")
                 .agg(F.sum("line_subtotal").alias("work"),
                      F.array_sort(F.collect_set("pay_type")).alias("pay_types")))
    return (zero.join(per_order, "ro_number")
            .where(F.col("work") > 0)
            .select("ro_number", "source_file",
                    round_money(F.col("work")).alias("work_value"), "pay_types"))


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header rows whose order number has no service line."""
    with_lines = lines.select("ro_number").distinct()
    return (orders.select("ro_number", "source_file", "total_charges")
            .join(with_lines, "ro_number", "left_anti"))


def orphan_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Line order numbers without any header row, with their line counts."""
    counted = lines.groupBy("ro_number").agg(F.count(F.lit(1)).alias("n_lines"))
    return counted.join(orders.select("ro_number").distinct(), "ro_number", "left_anti")


# --------------------------------------------------------------------------- reconciliation

def reconcile(parents: DataFrame, children: DataFrame, keys: list[str], stated: str,
              amount: str, tolerance: float = 1.0,
              names: tuple[str, str, str] = ("stated", "summed", "delta"),
              child_filter=None) -> DataFrame:
    """Parents whose stated total differs from the sum of their children by more than
    ``tolerance``.

    Children are summed per key before the join, so each parent row pairs with
    its children's sum; parents sharing a key and a stated value form one group,
    as a row-level pairing would.  A NULL stated total counts as 0 in the test
    but leaves ``delta`` NULL; parents without children, or whose children's
    amounts are all NULL, never appear.
    """
    stated_name, summed_name, delta_name = names
    kids = children.where(child_filter) if child_filter is not None else children
    per_key = kids.groupBy(*keys).agg(F.sum(amount).alias("_s"))
    grouped = (parents.select(*keys, stated)
               .join(per_key, keys)
               .groupBy(*keys, stated)
               .agg(F.sum("_s").alias("_S")))
    gap = F.coalesce(F.col(stated), F.lit(0.0)) - F.col("_S")
    return (grouped.where(F.col("_S").isNotNull() & (F.abs(gap) > tolerance))
            .select(*keys,
                    F.col(stated).alias(stated_name),
                    round_money(F.col("_S")).alias(summed_name),
                    round_money(F.col(stated) - F.col("_S")).alias(delta_name)))


def reconcile_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header total charges against the sum of line subtotals."""
    return (reconcile(orders, lines, ["ro_number"], "total_charges", "line_subtotal",
                      names=("header_charges", "sum_line_subtotal", "delta"))
            .orderBy(F.abs("delta").desc_nulls_last()))


def reconcile_labor_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header labor total against the sum of line labor subtotals."""
    return (reconcile(orders, lines, ["ro_number"], "total_labor", "labor_subtotal")
            .orderBy(F.abs("delta").desc_nulls_last()))


def reconcile_parts_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Header parts total against the sum of line parts totals."""
    return (reconcile(orders, lines, ["ro_number"], "total_parts", "parts_total")
            .orderBy(F.abs("delta").desc_nulls_last()))


def reconcile_line_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """A line's stated parts total against the sum of its parts' sale amounts."""
    numbered = lines.where(F.col("line_number").isNotNull())
    return reconcile(numbered, parts, ["ro_number", "line_number"], "parts_total",
                     "part_sale", child_filter=F.col("line_number").isNotNull())


def due_vs_charges_and_tax(orders: DataFrame) -> DataFrame:
    """Orders whose amount due is not total charges plus sales tax, within one cent."""
    gap = F.col("total_due") - (F.col("total_charges") + F.col("sales_tax"))
    return (orders.where(F.col("total_due").isNotNull() & F.col("total_charges").isNotNull()
                         & F.col("sales_tax").isNotNull() & (F.abs(gap) > 0.01))
            .select("ro_number", "source_file", round_money(gap).alias("gap")))


def line_subtotal_check(lines: DataFrame) -> DataFrame:
    """Lines whose subtotal is not labor + parts + misc - discount, within one cent."""
    parts = ["labor_subtotal", "parts_total", "misc_charges", "labor_discount", "line_subtotal"]
    gap = F.col("line_subtotal") - (F.col("labor_subtotal") + F.col("parts_total")
                                    + F.col("misc_charges") - F.col("labor_discount"))
    present = F.lit(True)
    for c in parts:
        present = present & F.col(c).isNotNull()
    return (lines.where(present & (F.abs(gap) > 0.01))
            .select("ro_number", "line_number", round_money(gap).alias("gap")))


def odometer_anomalies(orders: DataFrame) -> DataFrame:
    """Orders whose mileage out is below mileage in."""
    return (orders.where(F.col("miles_in").isNotNull() & F.col("miles_out").isNotNull()
                         & (F.col("miles_out") < F.col("miles_in")))
            .select("ro_number", "source_file", "miles_in", "miles_out",
                    (F.col("miles_in") - F.col("miles_out")).alias("gap")))


# ---------------------------------------------------------------------- single-table aggregates

def pay_type_mix(lines: DataFrame) -> DataFrame:
    """Line count, distinct orders and line value per exact pay type, highest value first."""
    return (lines.groupBy("pay_type")
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.count_distinct("ro_number").alias("num_ros"),
                 round_money(F.sum("line_subtotal")).alias("total_value"))
            .orderBy(_by_value_desc("total_value")))


def pay_type_audit(lines: DataFrame) -> DataFrame:
    """Pay type values outside the three conventional codes, NULL included."""
    odd = F.col("pay_type").isNull() | ~F.col("pay_type").isin(*CONVENTIONAL_PAY_TYPES)
    return lines.where(odd).groupBy("pay_type").agg(F.count(F.lit(1)).alias("num_lines"))


def technician_productivity(lines: DataFrame) -> DataFrame:
    """Operations and labor hours per technician, most hours first."""
    return (lines.where(F.col("technician").isNotNull())
            .groupBy("technician")
            .agg(F.count(F.lit(1)).alias("num_operations"),
                 F.round(F.sum("labor_hours"), 1).alias("total_hours"))
            .orderBy(_by_value_desc("total_hours")))


def technician_hours_by_pay_type(lines: DataFrame) -> DataFrame:
    """Operations and labor hours per technician and pay type."""
    return (lines.where(F.col("technician").isNotNull())
            .groupBy("technician", "pay_type")
            .agg(F.count(F.lit(1)).alias("num_operations"),
                 F.round(F.sum("labor_hours"), 1).alias("total_hours")))


def op_code_stats(lines: DataFrame) -> DataFrame:
    """Per operation code: lines, hours booked, average hours and line value."""
    return (lines.groupBy("op_code")
            .agg(F.count(F.lit(1)).alias("num_lines"),
                 F.round(F.sum("labor_hours"), 1).alias("total_hours"),
                 F.round(F.avg("labor_hours"), 2).alias("avg_hours"),
                 round_money(F.sum("line_subtotal")).alias("total_value")))


def customer_revenue_by_op_code(lines: DataFrame) -> DataFrame:
    """Customer-pay line value and distinct orders per operation code."""
    return (lines.where(F.col("pay_type") == "CUST")
            .groupBy("op_code")
            .agg(F.count_distinct("ro_number").alias("num_ros"),
                 round_money(F.sum("line_subtotal")).alias("revenue"))
            .orderBy(_by_value_desc("revenue")))


def top_parts(parts: DataFrame, k: int = 20) -> DataFrame:
    """The k most-used (part number, description) groups by total quantity."""
    return (parts.where(F.col("part_number").isNotNull())
            .groupBy("part_number", "part_description")
            .agg(F.sum("quantity").alias("total_qty"),
                 round_money(F.sum("part_sale")).alias("total_sale"))
            .orderBy(F.col("total_qty").desc_nulls_last(),
                     F.col("part_number").asc_nulls_first(),
                     F.col("part_description").asc_nulls_first())
            .limit(k))


def parts_margin_by_part(parts: DataFrame) -> DataFrame:
    """Sales, cost and margin per part number."""
    summed = (parts.where(F.col("part_number").isNotNull())
              .groupBy("part_number")
              .agg(F.count(F.lit(1)).alias("num_rows"),
                   F.sum("part_sale").alias("_sale"),
                   F.sum("part_cost").alias("_cost")))
    return summed.select("part_number", "num_rows",
                         round_money(F.col("_sale")).alias("total_sale"),
                         round_money(F.col("_cost")).alias("total_cost"),
                         round_money(F.col("_sale") - F.col("_cost")).alias("margin"))


def parts_per_op_code(parts: DataFrame) -> DataFrame:
    """Part rows, units and distinct part numbers per operation code."""
    return (parts.groupBy("op_code")
            .agg(F.count(F.lit(1)).alias("num_rows"),
                 F.sum("quantity").alias("total_qty"),
                 F.count_distinct("part_number").alias("distinct_parts")))


def advisor_ticket_average(orders: DataFrame) -> DataFrame:
    """Orders and average amount due per service advisor."""
    return (orders.groupBy("service_advisor")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 round_money(F.avg("total_due")).alias("avg_total_due")))


def vehicle_year_mix(orders: DataFrame) -> DataFrame:
    """Orders and amount due per vehicle model year."""
    return (orders.groupBy("vehicle_year")
            .agg(F.count(F.lit(1)).alias("num_orders"),
                 round_money(F.sum("total_due")).alias("total_due_sum")))


def _has_vin(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("vin").isNotNull() & ~is_blank(F.col("vin")))


def vehicle_service_history(orders: DataFrame) -> DataFrame:
    """Per vehicle: distinct visits, mileage range and total billed."""
    return (_has_vin(orders).groupBy("vin")
            .agg(F.count_distinct("ro_number").alias("num_orders"),
                 F.min("miles_in").alias("first_miles"),
                 F.max("miles_out").alias("last_miles"),
                 round_money(F.sum("total_due")).alias("total_due_sum")))


def redacted_field_counts(orders: DataFrame,
                          fields=("vin", "make", "model", "color", "license_plate",
                                  "service_advisor")) -> DataFrame:
    """Per header text field: NULL, blank (redacted) and filled counts, in one pass."""
    aggs = []
    for f in fields:
        c = F.col(f)
        aggs += [F.count_if(c.isNull()).alias(f"{f}__null"),
                 F.count_if(is_blank(c)).alias(f"{f}__blank"),
                 F.count_if(c.isNotNull() & ~is_blank(c)).alias(f"{f}__filled")]
    wide = orders.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"),
                              F.col(f"{f}__null").alias("n_null"),
                              F.col(f"{f}__blank").alias("n_blank"),
                              F.col(f"{f}__filled").alias("n_filled")) for f in fields])
    return wide.select(F.inline(rows))


def duplicate_order_numbers(orders: DataFrame) -> DataFrame:
    """Order numbers published from more than one file, with those files."""
    pairs = orders.select("ro_number", "source_file").distinct()
    return (pairs.groupBy("ro_number")
            .agg(F.count(F.lit(1)).alias("num_files"),
                 F.array_sort(F.collect_list("source_file")).alias("files"))
            .where(F.col("num_files") >= 2))


# --------------------------------------------------------------------------- estimates and samples

def approx_distinct_vins_by_make(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per make (relative error ~``rsd``)."""
    return (_has_vin(orders).groupBy("make")
            .agg(F.approx_count_distinct("vin", rsd).cast("double").alias("approx_vins")))


def approx_labor_hours_quantiles(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and 90th percentile of labor hours per op code from a quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group whose rank error is
    at most n / accuracy, and always returns a value of the group.
    """
    q = F.percentile_approx("labor_hours", [0.5, 0.9], accuracy)
    return (lines.where(F.col("labor_hours").isNotNull())
            .groupBy("op_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("op_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_hitters(df: DataFrame, key: str, share: float = 0.02) -> DataFrame:
    """Keys holding at least ``share`` of the rows whose ``key`` is non-null.

    One aggregation with map-side partial counts, so a key holding a third of
    all rows is summed locally in every task before the shuffle.  The total is
    a scalar subquery over the same per-key counts, whose shuffle Spark reuses,
    so the input is scanned once.  Counts are exact.
    """
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("est_rows")))
    total = counts.select(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def approx_heavy_parts(parts: DataFrame, share: float = 0.02) -> DataFrame:
    """Part numbers on at least ``share`` of the part rows."""
    return heavy_hitters(parts.select("part_number"), "part_number", share)


def sample_rows(df: DataFrame, keys: list[str], fraction: float = 0.01,
                seed: int = 17) -> DataFrame:
    """Reproducible Bernoulli sample: each row is kept when a seeded 64-bit hash of its
    key falls below ``fraction``, so reruns and repartitioning keep the same rows."""
    buckets = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(buckets))
    return df.where(u < F.lit(int(fraction * buckets)))


def sample_orders_for_review(orders: DataFrame, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """About one order in a hundred, chosen by (ro_number, source_file)."""
    return sample_rows(orders.select(*ORDER_COLUMNS), ["ro_number", "source_file"],
                       fraction, seed)


# --------------------------------------------------------------------------- quality rules

def order_rules() -> dict:
    """Row-level expectations on published orders: name -> predicate flagging a violation.

    A zero total is legitimate (warranty and internal work) and is not flagged.
    """
    return {
        "odometer_backwards": (F.col("miles_in").isNotNull() & F.col("miles_out").isNotNull()
                               & (F.col("miles_out") < F.col("miles_in"))),
        "total_charges_missing": F.col("total_charges").isNull(),
        "total_due_missing": F.col("total_due").isNull(),
    }


def rule_counts(df: DataFrame, rules: dict, observation: Observation | None = None) -> DataFrame:
    """Violations per rule and rows checked, in one pass, without dropping any row.

    When an ``Observation`` is given the same counts are also recorded as run
    metrics of the action that consumes the result.
    """
    metrics = [F.count_if(pred).alias(name) for name, pred in rules.items()]
    metrics.append(F.count(F.lit(1)).alias("_checked"))
    source = df.observe(observation, *metrics) if observation is not None else df
    wide = source.agg(*metrics)
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations"),
                              F.col("_checked").alias("checked")) for name in rules])
    return wide.select(F.inline(rows))


def failed_rules(rules: dict):
    """Column: names of the broken rules of a row, in ascending order."""
    names = sorted(rules)
    flagged = F.array(*[F.when(rules[n], F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull())


def expect(df: DataFrame, rules: dict, on_violation: str = "count",
           observation: Observation | None = None) -> DataFrame:
    """Apply row-level quality rules (name -> predicate flagging a violation).

    ``count`` keeps every row and records per-rule violation counts as metrics
    of the action that consumes the result; ``drop`` keeps only rows breaking
    no rule; ``fail`` keeps every row but stops the job at the first violating
    row, naming the rules it breaks.
    """
    if on_violation == "count":
        metrics = [F.count_if(pred).alias(name) for name, pred in rules.items()]
        return df.observe(observation or Observation("expectations"), *metrics)
    broken = F.lit(False)
    for pred in rules.values():
        broken = broken | F.coalesce(pred, F.lit(False))
    if on_violation == "drop":
        return df.where(~broken)
    if on_violation == "fail":
        message = F.concat(F.lit("quality rules broken: "),
                           F.array_join(failed_rules(rules), ", "))
        # A filter, not a dropped column: the check must stay in the plan.
        return df.where(F.when(broken, F.raise_error(message)).isNull())
    raise ValueError(f"unknown on_violation mode: {on_violation!r}")


def comeback_candidates(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Vehicles whose same operation code appears on two or more distinct orders.

    ``vin, op_code, n_orders, first_miles, last_miles``: repeated work on one
    vehicle, a hint that an earlier repair did not hold (or a scheduled service).
    Lines are reduced to distinct (order, op code) pairs before the join, and
    the per-vehicle counts use partial aggregation, so a fleet vehicle with a
    third of all orders is summed per task.
    """
    ops = lines.where(F.col("op_code").isNotNull()).select("ro_number", "op_code").distinct()
    visits = (_has_vin(orders).select("vin", "ro_number", "miles_in")
              .join(ops, "ro_number"))
    return (visits.groupBy("vin", "op_code")
            .agg(F.count_distinct("ro_number").alias("n_orders"),
                 F.min("miles_in").alias("first_miles"),
                 F.max("miles_in").alias("last_miles"))
            .where(F.col("n_orders") >= 2))


# --------------------------------------------------------------------------- parts and invoices

def parts_used_together(parts: DataFrame) -> DataFrame:
    """Pairs of part numbers found on the same orders, with shares and lift.

    Parts are reduced to one row per order and part before they are paired, so repeated
    rows neither count twice nor multiply.  Blank and missing part numbers are left out.
    """
    held = (parts.where(F.col("part_number").isNotNull() & ~is_blank(F.col("part_number")))
            .select("ro_number", "part_number").distinct())
    n_orders = held.agg(F.count_distinct("ro_number").alias("n")).scalar()
    uses = held.groupBy("part_number").agg(F.count(F.lit(1)).alias("n"))
    first = held.withColumnRenamed("part_number", "part_a")
    second = held.withColumnRenamed("part_number", "part_b")
    pairs = (first.join(second, "ro_number").where(F.col("part_a") < F.col("part_b"))
             .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("num_orders")))
    return (pairs.join(uses.select(F.col("part_number").alias("part_a"), F.col("n").alias("n_a")),
                       "part_a")
            .join(uses.select(F.col("part_number").alias("part_b"), F.col("n").alias("n_b")),
                  "part_b")
            .select("part_a", "part_b", "num_orders",
                    (F.col("num_orders") / F.col("n_a")).alias("share_a"),
                    (F.col("num_orders") / F.col("n_b")).alias("share_b"),
                    (F.col("num_orders") * n_orders / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def invoices_with_item_counts(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Published invoices with the number of their items (0 if none)."""
    keys = ["source_file", "invoice_number"]
    counts = items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return (invoices.join(counts, keys, "left")
            .select(*keys, "bill_to", "terms", "invoice_total",
                    F.coalesce("n", F.lit(0)).cast("long").alias("num_items")))
