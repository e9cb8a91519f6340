"""Basket analysis: which products are bought together, and what to offer a buyer next.

For affinities the pair count is bounded by design: only the ``top_n`` products with the
most lines take part, so an invoice contributes at most top_n*(top_n-1)/2
pairs however large it is, and the product lookups that are broadcast hold
at most ``top_n`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions import broadcast_checked, distributed_row_number, round_half_even
from shopsight.session import checkpoint_root


def top_product_lines(clean: DataFrame, top_n: int = 60) -> DataFrame:
    """The ``top_n`` products (by exact Description) with the most clean lines."""
    counts = (
        clean.filter(F.col("Description").isNotNull())
        .groupBy(F.col("Description").alias("description"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    top = counts.orderBy(F.desc("lines"), F.asc("description")).limit(top_n)
    # At most top_n rows reach this window.
    w = Window.orderBy(F.desc("lines"), F.asc("description"))
    return top.select("description", "lines", F.row_number().over(w).cast("int").alias("rank"))


def invoice_baskets(clean: DataFrame, top: DataFrame) -> DataFrame:
    """One row per invoice: the sorted set of its distinct top products.

    ``top`` has at most top_n rows, so broadcasting it is safe; the
    semi-join keeps the line table's partitioning and needs no shuffle.
    """
    lines = clean.filter(F.col("Invoice").isNotNull()).join(
        F.broadcast(top.select(F.col("description").alias("Description"))), "Description", "left_semi"
    )
    return lines.groupBy("Invoice").agg(F.array_sort(F.collect_set("Description")).alias("items"))


def basket_pairs(clean: DataFrame, top: DataFrame, min_support: int = 5) -> DataFrame:
    """Invoices per unordered pair of top products, with each product's invoices.

    Each invoice contributes its set of distinct top products once; pairs are
    generated inside the invoice's (bounded) item array and counted with a
    partial aggregate.
    """
    baskets = invoice_baskets(clean, top)
    pair_expr = F.expr(
        "flatten(transform(sequence(1, size(items)), i -> "
        "transform(slice(items, i + 1, size(items)), b -> named_struct('a', items[i - 1], 'b', b))))"
    )
    pairs = (
        baskets.select(F.explode(pair_expr).alias("p"))
        .groupBy(F.col("p.a").alias("product_a"), F.col("p.b").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= min_support)
    )
    per_product = baskets.select(F.explode("items").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("invoices")
    )
    # per_product has at most top_n rows.
    pa = F.broadcast(per_product.select(F.col("product").alias("product_a"), F.col("invoices").alias("invoices_a")))
    pb = F.broadcast(per_product.select(F.col("product").alias("product_b"), F.col("invoices").alias("invoices_b")))
    return pairs.join(pa, "product_a").join(pb, "product_b").select(
        "product_a", "product_b", "support", "invoices_a", "invoices_b"
    )


def basket_affinity(pairs: DataFrame, per_source: int = 5) -> DataFrame:
    """For each source product, its ``per_source`` best companions by confidence.

    confidence = 100 x support / invoices with the source, rounded half-even
    to one place; ranking uses the rounded value, ties by product name.
    """
    both = pairs.select(
        F.col("product_a").alias("source"),
        F.col("product_b").alias("product"),
        "support",
        F.col("invoices_a").alias("source_invoices"),
    ).unionByName(
        pairs.select(
            F.col("product_b").alias("source"),
            F.col("product_a").alias("product"),
            "support",
            F.col("invoices_b").alias("source_invoices"),
        )
    )
    scored = both.withColumn(
        "confidence", round_half_even(100.0 * F.col("support") / F.col("source_invoices"), 1)
    )
    w = Window.partitionBy("source").orderBy(F.desc("confidence"), F.asc("product"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= per_source)
        .select("source", "product", "confidence", "support", "rank")
    )


def affinity_document(affinity: DataFrame) -> DataFrame:
    """One nested record per source: its targets in rank order."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "product", "confidence", "support")))
    return affinity.groupBy("source").agg(
        F.transform(
            ordered,
            lambda t: F.struct(
                t["product"].alias("product"), t["confidence"].alias("confidence"), t["support"].alias("support")
            ),
        ).alias("targets")
    )


# Stock codes of charges that are no products: postage, manual entries and adjustments.
CHARGE_CODES = ["POST", "M", "ADJUST"]


# Best companions of each product that are tried first; only buyers who own nearly all of them look further.
FIRST_COMPANIONS = 50


def _companions(baskets: DataFrame, min_support: int) -> DataFrame:
    """For each product ``because``, the ``products`` bought with it, best first, and in ``less`` their negative confidences.

    ``baskets`` holds one array of product numbers per invoice.
    """
    pairs = (
        baskets.select("items", F.posexplode("items").alias("at", "a"))
        .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_support)
    )
    sides = F.array(F.struct(F.col("a").alias("because"), F.col("b").alias("product")),
                    F.struct(F.col("b").alias("because"), F.col("a").alias("product")))
    invoices = baskets.select(F.explode("items").alias("because")).groupBy("because").agg(F.count(F.lit(1)).alias("invoices"))
    scored = pairs.select("support", F.inline(sides)).join(broadcast_checked(invoices.checkpoint()), "because").select(
        "because", (-100.0 * F.col("support") / F.col("invoices")).alias("less"), "product"
    )
    # One array per product, no longer than the catalogue.
    best = scored.groupBy("because").agg(F.sort_array(F.collect_list(F.struct("less", "product"))).alias("best"))
    return best.select("because", F.col("best.product").alias("products"), F.col("best.less").alias("less"))


def _fresh_offers(asked: DataFrame, per_customer: int) -> DataFrame:
    """The first ``per_customer`` companions of each row that aren't among the ``owned`` products."""
    fresh = F.slice(F.array_except("products", "owned"), 1, per_customer)
    offers = F.transform(fresh, lambda p: F.struct(F.element_at("less", F.array_position("products", p).cast("int")).alias("less"),
                                                   p.alias("product")))
    return asked.select("CustomerID", "because", F.inline(offers))


def _best_offers(offers: DataFrame, per_customer: int) -> DataFrame:
    """Each customer's ``per_customer`` best products, with the bought product that speaks most for each."""
    best = offers.groupBy("CustomerID", "product").agg(F.min(F.struct("less", "because")).alias("best"))
    order = Window.partitionBy("CustomerID").orderBy("best.less", "product")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= per_customer)
    return ranked.select("CustomerID", "rank", "product", "best.less", "best.because")


def product_recommendations(clean: DataFrame, per_customer: int = 5, min_support: int = 5,
                            first: int = FIRST_COMPANIONS) -> DataFrame:
    """Products each customer never bought that go best with something they did buy.

    The confidence of an offer is the highest share, over the customer's
    products, of invoices with that product that also hold the offered one;
    ``because`` names that product.  Pairs on fewer than ``min_support``
    invoices are ignored.

    Of a bought product's companions, best first, only the first
    ``per_customer`` that the customer doesn't own can be offered.  They are
    looked for among its ``first`` best companions.  Where these hold too few,
    and the next one could still beat the customer's offers so far, all
    companions are searched, so the result is exact.  Products are numbered in
    the order of their names, and all of this works on numbers.
    """
    checkpoint_root(clean.sparkSession)
    lines = clean.filter(
        F.col("Invoice").isNotNull() & F.col("Description").isNotNull() & ~F.col("StockCode").isin(*CHARGE_CODES)
    ).select("CustomerID", "Invoice", F.col("Description").alias("name"))
    numbers = distributed_row_number(lines.select("name").distinct().checkpoint(), [F.col("name")])
    names = broadcast_checked(numbers.select("name", F.col("row_number").cast("int").alias("product")).checkpoint())
    coded = lines.join(names, "name")
    baskets = coded.groupBy("Invoice").agg(F.sort_array(F.collect_set("product")).alias("items")).select("items").checkpoint()
    companions = _companions(baskets, min_support).checkpoint()
    owned = coded.filter(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.collect_set("product").alias("owned")).checkpoint()

    heads = companions.select(
        "because", F.slice("products", 1, first).alias("products"), F.slice("less", 1, first).alias("less"),
        F.when(F.size("less") > first, F.col("less")[first - 1]).alias("last"),
    )
    asked = owned.select("CustomerID", "owned", F.explode("owned").alias("because")).join(broadcast_checked(heads), "because")
    found = _best_offers(_fresh_offers(asked, per_customer), per_customer).checkpoint()
    # The confidence that a further offer has to reach; none where a customer has too few offers.
    reach = found.filter(F.col("rank") == per_customer).select("CustomerID", F.col("less").alias("reach"))
    unsettled = (
        asked.filter(F.col("last").isNotNull()).join(reach, "CustomerID", "left")
        .filter(F.coalesce(F.col("last") <= F.col("reach"), F.lit(True)))
        .filter(F.size(F.array_except("products", "owned")) < per_customer)
        .select("CustomerID", "owned", "because")
    )
    further = _fresh_offers(unsettled.join(companions, "because"), per_customer)
    best = _best_offers(found.select("CustomerID", "because", "less", "product").unionByName(further), per_customer)
    reasons = names.select(F.col("product").alias("because"), F.col("name").alias("_because"))
    return best.join(names, "product").join(reasons, "because").select(
        "CustomerID", "rank", F.col("name").alias("product"), (-F.col("less")).alias("confidence"), F.col("_because").alias("because")
    )
