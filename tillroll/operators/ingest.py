"""Receipt ingest: parse, validate and flatten topic messages into staging lines.

Every step is a narrow transformation of one message (no shuffle), so the
same functions run on a batch table and on each micro-batch of a stream. A
payload is decoded and parsed once; all checks read the parsed variant.

A message's verdict is the first rule it breaks:
malformed, missing_field, bad_datetime, future, stale, empty_items,
bad_item, overflow; otherwise ok.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import receipt_json as rj

VERDICTS = (
    "malformed",
    "missing_field",
    "bad_datetime",
    "future",
    "stale",
    "empty_items",
    "bad_item",
    "overflow",
    "ok",
)

# Item problems, in the order they are tested.
ITEM_PROBLEMS = ("not_object", "bad_sku", "no_brand", "bad_price", "bad_quantity", "bad_discount")


@dataclass(frozen=True)
class IngestSettings:
    """How messages are judged and staged.

    as_of: the run clock, or None to judge each message at its own arrival in
    UTC; sale times after it are future, and those more than ``max_age_days``
    before it are stale (both bounds pass).
    missing_discount: "null" stages an absent discount as NULL so a promotion
    can still apply at load; "zero" stages 0.00.
    on_bad_item: "reject_receipt" rejects a receipt with any bad item;
    "drop_item" drops bad items and keeps the rest.
    """

    as_of: dt.datetime | None = dt.datetime(2025, 7, 31, 18, 0, 0)
    max_age_days: int = 7
    missing_discount: str = "null"
    on_bad_item: str = "reject_receipt"

    def __post_init__(self):
        if self.missing_discount not in ("null", "zero"):
            raise ValueError(f"missing_discount must be 'null' or 'zero', not {self.missing_discount!r}")
        if self.on_bad_item not in ("reject_receipt", "drop_item"):
            raise ValueError(f"on_bad_item must be 'reject_receipt' or 'drop_item', not {self.on_bad_item!r}")


#: Each message judged as of its own arrival, so that a delayed or repeated run judges alike.
AT_ARRIVAL = IngestSettings(as_of=None)

# Message columns as read from the topic; fences pass them through untouched.
MESSAGE_COLUMNS = ("ingest_seq", "source_partition", "msg_key", "broker_ts", "value")


def as_messages(records: DataFrame) -> DataFrame:
    """Topic records in the columns of messages.

    ``ingest_seq`` is the offset. Offsets count per partition, so
    (source_partition, ingest_seq) identifies a message.
    """
    return records.select(
        F.col("offset").alias("ingest_seq"),
        F.col("partition").alias("source_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value"),
    )


def fence(df: DataFrame, passthrough: tuple[str, ...] = MESSAGE_COLUMNS) -> DataFrame:
    """The same rows and columns, with the derived ones evaluated at this point of the plan.

    The optimizer pushes a filter on a derived column down through the
    projection that derives it, copying the expression into the filter; for a
    verdict that means parsing every payload again inside one huge filter. A
    one-element ``inline`` is a generator, and filters on generator output
    stay above it, so each derived column is computed once per row. Columns in
    ``passthrough`` (the raw payload among them) are carried beside the
    generator without being copied into it.
    """
    through = [c for c in df.columns if c in passthrough]
    derived = [c for c in df.columns if c not in passthrough]
    return df.select(*through, F.inline(F.array(F.struct(*[F.col(c) for c in derived]))))


def spread_for_parsing(messages: DataFrame) -> DataFrame:
    """Give the CPU-bound parse at least one task per core.

    A small batch often arrives as one file with one row group, which Spark
    reads as one partition, so one core would parse everything. When a batch
    has fewer partitions than the cluster has cores, its rows are spread
    round-robin first; large inputs already have many splits and are left
    alone, as are streaming inputs, which Spark partitions by source.
    """
    if messages.isStreaming:
        return messages
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def _read_messages(messages: DataFrame) -> DataFrame:
    """Each message with ``parsed``, its JSON as a variant and, if all its fields have their usual types, typed.

    ``_usual`` is NULL where a field may have another type, or where ``items``
    is no array of objects; the variant tells those apart.
    """
    text = F.col("_text")
    with_text = spread_for_parsing(messages).withColumn("_text", rj.payload_text(F.col("value"))).withColumn(
        "_usual_types", rj.has_usual_types(text)
    )
    v = F.col("_variant")
    with_json = with_text.withColumn(
        "_variant", F.try_parse_json(F.when(F.col("_usual_types"), text).otherwise(rj.with_names_as_sent(text)))
    )
    is_object = v.isNotNull() & (F.ltrim(text).startswith("{") | rj.is_object(v))
    parsed = with_json.withColumn("parsed", F.coalesce(is_object & rj.single_json_value(text), F.lit(False)))
    typed = parsed.withColumn("_typed", F.when(F.col("parsed") & F.col("_usual_types"), rj.usual_receipt(text)))
    items = F.col("_typed.items")
    whole = items.isNotNull() & ~F.exists(items, lambda item: item.isNull())
    return typed.withColumns(
        {"_usual": F.when(whole, F.col("_typed")), "_json": F.when(F.col("parsed"), v)}
    ).drop("_text", "_usual_types", "_variant", "_typed")


def _with_header(read: DataFrame) -> DataFrame:
    """Add the header fields as text and their presence flags."""
    usual = F.col("_usual")
    j = F.when(usual.isNull(), F.col("_json"))
    fields = read.withColumns({f"_{name}": rj.field(j, name) for name in ("receipt_id", "store_id", "datetime")})
    return fields.withColumns(
        {
            "receipt_id": F.coalesce(usual["receipt_id"], rj.name_text(j, "receipt_id")),
            "store_id": F.coalesce(usual["store_id"], rj.name_text(j, "store_id")),
            "datetime_text": F.coalesce(usual["datetime"], rj.name_text(j, "datetime")),
            "_has_receipt_id": usual["receipt_id"].isNotNull() | rj.present(F.col("_receipt_id")),
            "_has_store_id": usual["store_id"].isNotNull() | rj.present(F.col("_store_id")),
            "_has_datetime": usual["datetime"].isNotNull() | rj.present(F.col("_datetime")),
            "_datetime_is_string": usual["datetime"].isNotNull() | rj.is_string(F.col("_datetime")),
        }
    ).drop("_receipt_id", "_store_id", "_datetime")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``parsed``, the header fields as text, presence flags and the items array.

    parsed is true when the value is valid UTF-8 holding exactly one JSON
    object, with no NaN or Infinity literal and no key repeated in any object.
    """
    out = _with_header(_read_messages(messages)).withColumn("items", rj.items_array(F.col("_json")))
    return fence(out.withColumn("n_items", _n_items(F.col("items"))).drop("_json", "_usual"))


def _n_items(items: Column) -> Column:
    return F.when(items.isNotNull(), F.size(items).cast("int"))


def missing_fields(parsed: DataFrame) -> Column:
    """Required header fields that are absent or null (items also when not an array), in order."""
    checks = [
        F.when(~F.col("_has_receipt_id"), F.lit("receipt_id")),
        F.when(~F.col("_has_store_id"), F.lit("store_id")),
        F.when(~F.col("_has_datetime"), F.lit("datetime")),
        F.when(F.col("n_items").isNull(), F.lit("items")),
    ]
    return F.filter(F.array(*checks), lambda c: c.isNotNull())


# The item fields the rules read, extracted from an item variant in one cast.
# A JSON null stays a variant null, an absent field is NULL, and an item that
# is not an object gives a NULL struct.
ITEM_FIELDS = (
    "struct<sku_id:variant,brand:variant,price:variant,quantity:variant,"
    "discount:variant,promotion_id:variant,"
    f"sku_id{rj.AS_SENT}:string,brand{rj.AS_SENT}:string,promotion_id{rj.AS_SENT}:string>"
)


def item_fields(e: Column) -> Column:
    return F.try_variant_get(e, "$", ITEM_FIELDS)


def item_types(f: Column) -> Column:
    """The field struct with the variant type names of the fields the rules test."""
    return F.struct(
        f.alias("f"),
        rj.variant_type(f["sku_id"]).alias("sku_type"),
        rj.variant_type(f["price"]).alias("price_type"),
        rj.variant_type(f["quantity"]).alias("quantity_type"),
        rj.variant_type(f["discount"]).alias("discount_type"),
    )


def item_facts(t: Column) -> Column:
    """From an item's typed fields, every number and text the rules and staging use.

    Higher-order functions evaluate their lambdas without common-subexpression
    reuse, so each value is derived once here and the rules read plain fields.
    Conversions run only for fields of a fitting type: a failed conversion is
    costly, and most ids are strings that would fail a number or boolean cast.
    """
    f = t["f"]
    sku, price, quantity, discount = f["sku_id"], f["price"], f["quantity"], f["discount"]

    def number(v, type_name, convert):
        return F.when(rj.is_numeric_type(type_name), convert(v))

    def name(field):
        return F.coalesce(f[field + rj.AS_SENT], rj.as_text(f[field]))

    return F.struct(
        f.isNotNull().alias("is_object"),
        sku.isNull().alias("sku_absent"),
        rj.is_json_null(sku).alias("sku_null"),
        t["sku_type"].alias("sku_type"),
        name("sku_id").alias("sku_text"),
        number(sku, t["sku_type"], rj.as_double).alias("sku_number"),
        F.when(t["sku_type"] == "BOOLEAN", F.try_variant_get(sku, "$", "boolean")).alias("sku_bool"),
        rj.present(f["brand"]).alias("brand_present"),
        name("brand").alias("brand_text"),
        name("promotion_id").alias("promotion_text"),
        rj.is_numeric_type(t["price_type"]).alias("price_is_number"),
        number(price, t["price_type"], rj.as_double).alias("price_number"),
        number(price, t["price_type"], rj.as_cents).alias("price_cents"),
        rj.is_numeric_type(t["quantity_type"]).alias("quantity_is_number"),
        number(quantity, t["quantity_type"], rj.as_double).alias("quantity_number"),
        number(quantity, t["quantity_type"], rj.as_truncated_int).alias("quantity_int"),
        discount.isNotNull().alias("discount_present"),
        rj.is_json_null(discount).alias("discount_null"),
        rj.is_numeric_type(t["discount_type"]).alias("discount_is_number"),
        number(discount, t["discount_type"], rj.as_double).alias("discount_number"),
        number(discount, t["discount_type"], rj.as_cents).alias("discount_cents"),
    )


def problem_of(x: Column) -> Column:
    """The first problem of an item from its facts, or NULL when the item is usable.

    Comparisons use the raw JSON numbers, before rounding to cents.
    """
    falsy_sku = (
        x["sku_absent"]
        | x["sku_null"]
        | ((x["sku_type"] == "BOOLEAN") & ~x["sku_bool"])
        | ((x["sku_type"] == "STRING") & (x["sku_text"] == ""))
        | (x["sku_number"] == 0)
    )
    bad_price = ~x["price_is_number"] | (x["price_number"] <= 0)
    bad_quantity = ~x["quantity_is_number"] | (x["quantity_number"] <= 0)
    bad_discount = x["discount_present"] & (
        x["discount_null"]
        | ~x["discount_is_number"]
        | (x["discount_number"] < 0)
        | (x["discount_number"] > x["price_number"])
    )
    return (
        F.when(~x["is_object"], F.lit("not_object"))
        .when(F.coalesce(falsy_sku, F.lit(False)), F.lit("bad_sku"))
        .when(~x["brand_present"], F.lit("no_brand"))
        .when(F.coalesce(bad_price, F.lit(True)), F.lit("bad_price"))
        .when(F.coalesce(bad_quantity, F.lit(True)), F.lit("bad_quantity"))
        .when(F.coalesce(bad_discount, F.lit(False)), F.lit("bad_discount"))
    )


def overflow_of(x: Column) -> Column:
    """True when the price or a present discount, rounded to cents, reaches 10^8, or the quantity is no INT."""
    return F.coalesce(
        x["price_cents"].isNull() | x["quantity_int"].isNull() | (x["discount_present"] & x["discount_cents"].isNull()),
        F.lit(True),
    )


# What a checked item carries on: its position, its problem, and the values staging needs.
_CARRIED = (
    "sku_text",
    "brand_text",
    "promotion_text",
    "price_number",
    "quantity_number",
    "discount_number",
    "price_cents",
    "quantity_int",
    "discount_cents",
)


def checked_items(items: Column) -> Column:
    """Each item as a struct of its position, problem, overflow flag and staging values.

    Four passes over the array, so that each extraction runs once per item:
    one cast to the field struct, one typing of its fields, one derivation of
    facts, one rule check.
    """
    fields = F.transform(items, lambda e, i: F.struct(i.alias("pos"), item_fields(e).alias("f")))
    typed = F.transform(fields, lambda s: F.struct(s["pos"].alias("pos"), item_types(s["f"]).alias("t")))
    facts = F.transform(typed, lambda s: F.struct(s["pos"].alias("pos"), item_facts(s["t"]).alias("x")))
    return F.transform(
        facts,
        lambda s: F.struct(
            s["pos"].alias("pos"),
            problem_of(s["x"]).alias("problem"),
            overflow_of(s["x"]).alias("overflow"),
            *[s["x"][c].alias(c) for c in _CARRIED],
        ),
    )


def checked_usual_items(items: Column) -> Column:
    """What ``checked_items`` gives, from the typed items of a usual receipt, where only absent fields are NULL."""

    def checked(f: Column, pos: Column) -> Column:
        problem = (
            F.when(f["sku_id"].isNull() | (f["sku_id"] == ""), F.lit("bad_sku"))
            .when(f["brand"].isNull(), F.lit("no_brand"))
            .when(f["price"].isNull() | (f["price"] <= 0), F.lit("bad_price"))
            .when(f["quantity"].isNull() | (f["quantity"] <= 0), F.lit("bad_quantity"))
            .when(f["discount"] > f["price"], F.lit("bad_discount"))
        )
        values = {
            "sku_text": f["sku_id"],
            "brand_text": f["brand"],
            "promotion_text": f["promotion_id"],
            "price_number": f["price"].cast("double"),
            "quantity_number": f["quantity"].cast("double"),
            "discount_number": f["discount"].cast("double"),
            "price_cents": f["price"].cast("decimal(10,2)"),
            "quantity_int": f["quantity"].cast("int"),
            "discount_cents": f["discount"].cast("decimal(10,2)"),
        }
        return F.struct(
            pos.alias("pos"),
            problem.alias("problem"),
            (f["price"].isNull() | f["quantity"].isNull()).alias("overflow"),
            *[values[c].alias(c) for c in _CARRIED],
        )

    return F.transform(items, checked)


def check_messages(messages: DataFrame) -> DataFrame:
    """``parse_messages`` with the checked items (``_checked``) in place of ``items``."""
    usual = F.col("_usual.items")
    items = rj.items_array(F.when(usual.isNull(), F.col("_json")))
    read = fence(_with_header(_read_messages(messages)).withColumn("items", items).drop("_json"))
    checked = F.when(usual.isNotNull(), checked_usual_items(usual)).otherwise(checked_items(F.col("items")))
    return read.withColumns({"n_items": F.coalesce(_n_items(usual), _n_items(F.col("items"))), "_checked": checked}).drop(
        "items", "_usual"
    )


def with_sale_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("sale_time", rj.sale_time(F.col("datetime_text"), F.col("_datetime_is_string")))


def judge(messages: DataFrame, settings: IngestSettings = IngestSettings()) -> DataFrame:
    """Parse every message and give it exactly one verdict.

    ``_kept`` holds the checked items to stage: all of them, or under
    ``drop_item`` only those without a problem or overflow, each keeping its
    original position.
    """
    checked = fence(with_sale_time(check_messages(messages)))
    as_of = rj.utc_wall_clock(F.col("broker_ts")) if settings.as_of is None else F.lit(settings.as_of)
    oldest = as_of - F.make_dt_interval(F.lit(settings.max_age_days))
    items = F.col("_checked")
    if settings.on_bad_item == "drop_item":
        kept = F.filter(items, lambda s: s["problem"].isNull() & ~s["overflow"])
        item_rule = F.when(F.size(kept) == 0, F.lit("bad_item"))
    else:
        kept = items
        item_rule = F.when(F.exists(items, lambda s: s["problem"].isNotNull()), F.lit("bad_item")).when(
            F.exists(items, lambda s: s["overflow"]), F.lit("overflow")
        )
    verdict = (
        F.when(~F.col("parsed"), F.lit("malformed"))
        .when(F.size(missing_fields(checked)) > 0, F.lit("missing_field"))
        .when(F.col("sale_time").isNull(), F.lit("bad_datetime"))
        .when(F.col("sale_time") > as_of, F.lit("future"))
        .when(F.col("sale_time") < oldest, F.lit("stale"))
        .when(F.col("n_items") == 0, F.lit("empty_items"))
    )
    verdict = F.coalesce(verdict, item_rule, F.lit("ok"))
    return fence(checked.withColumn("_kept", kept).withColumn("verdict", verdict).drop("_checked"))


def item_rows(parsed: DataFrame) -> DataFrame:
    """One row per element of ``items`` (any verdict), with its position and problem."""
    exploded = parsed.where(F.col("items").isNotNull()).select(
        "ingest_seq",
        F.posexplode("items").alias("item_pos", "_item"),
    )
    typed = exploded.select("ingest_seq", "item_pos", item_types(item_fields(F.col("_item"))).alias("_t"))
    facts = typed.select("ingest_seq", "item_pos", item_facts(F.col("_t")).alias("_x"))
    return facts.select(
        "ingest_seq",
        F.col("item_pos").cast("int").alias("item_pos"),
        problem_of(F.col("_x")).alias("problem"),
    )


def flat_items(judged: DataFrame) -> DataFrame:
    """One row per kept item of each ok message, header fields repeated, raw JSON values."""
    ok = judged.where(F.col("verdict") == "ok")
    exploded = ok.select(
        "ingest_seq",
        "source_partition",
        "receipt_id",
        "store_id",
        "datetime_text",
        "sale_time",
        F.explode("_kept").alias("_k"),
    )
    k = F.col("_k")
    return exploded.select(
        "ingest_seq",
        k["pos"].cast("int").alias("item_pos"),
        "receipt_id",
        "store_id",
        "datetime_text",
        "sale_time",
        k["sku_text"].alias("sku_id"),
        k["brand_text"].alias("brand"),
        k["promotion_text"].alias("promotion_id"),
        k["price_number"].alias("price"),
        k["quantity_number"].alias("quantity"),
        k["discount_number"].alias("discount"),
        k["price_cents"].alias("_price_cents"),
        k["quantity_int"].alias("_quantity_int"),
        k["discount_cents"].alias("_discount_cents"),
        "source_partition",
    )


def conform_lines(flat: DataFrame, settings: IngestSettings = IngestSettings()) -> DataFrame:
    """Cast flattened items to staging types.

    Price and discount are rounded to cents half away from zero; quantity is
    truncated toward zero; an absent discount is NULL, or 0.00 under
    ``missing_discount="zero"``. Ids stay exactly as sent.
    """
    discount = F.col("_discount_cents")
    if settings.missing_discount == "zero":
        discount = F.coalesce(discount, F.lit(0).cast("decimal(10,2)"))
    return flat.select(
        "ingest_seq",
        "item_pos",
        "receipt_id",
        "store_id",
        F.col("sale_time").alias("datetime"),
        "sku_id",
        "brand",
        F.col("_price_cents").alias("price"),
        F.col("_quantity_int").alias("quantity"),
        discount.alias("discount"),
        "promotion_id",
        "source_partition",
    )


STAGED_LINE_COLUMNS = (
    "ingest_seq",
    "item_pos",
    "receipt_id",
    "store_id",
    "datetime",
    "sku_id",
    "brand",
    "price",
    "quantity",
    "discount",
    "promotion_id",
    "source_partition",
)


def staged_lines(judged: DataFrame, settings: IngestSettings = IngestSettings()) -> DataFrame:
    """Staging rows for the ok messages of judged messages (no batch id yet)."""
    return conform_lines(flat_items(judged), settings).select(*STAGED_LINE_COLUMNS)


def rejects(judged: DataFrame) -> DataFrame:
    """Every message that is not staged, with its verdict and raw payload."""
    return judged.where(F.col("verdict") != "ok").select(
        "ingest_seq", "source_partition", "receipt_id", "verdict", "value"
    )
