"""Parse and validate JSON order documents, and convert them to header and line rows.

A document has the following structure, where ``?`` marks an optional field::

    {ord_id, usr_id, pay_stat_id, order_date?, total_amount?, total_discount?,
     lines: [{prd_id, qty, unit_price, shp_stat_id, seq?, discount?, comment_text?, rating?}]}

Every field is first parsed as a string. This distinguishes missing values from invalid ones, and
allows numbers to be sent as strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    size,
    transform,
    try_parse_json,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cratehouse.functions.coercion import as_number, as_utc_time, round_to_cents
from cratehouse.functions.dates import truncate_to_seconds
from cratehouse.operators.joins import flag_key_exists
from cratehouse.operators.ranking import Scan
from cratehouse.operators.sequences import fill_sequence
from cratehouse.plans.intake.deliveries import deduplicate_feed
from cratehouse.session import job
from cratehouse.sources.rules import TEXT_LIMITS
from cratehouse.sources.schemas import PRICE, SOURCE_TABLES
from cratehouse.sources.store import open_tables

HEADER_IDS = ("ord_id", "usr_id", "pay_stat_id")
HEADER_FIELDS = (
    "ord_id",
    "order_date",
    "usr_id",
    "pay_stat_id",
    "total_amount",
    "total_discount",
)
LINE_FIELDS = (
    "seq",
    "qty",
    "unit_price",
    "discount",
    "comment_text",
    "rating",
    "prd_id",
    "shp_stat_id",
)

_HEADER_TYPES = SOURCE_TABLES["ord_hdr"].columns
_LINE_TYPES = SOURCE_TABLES["ord_dtl"].columns
_ZERO = r"\A[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?\z"
_LONG_NUMBER = r"[\d.]{17}"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _string_fields_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name}: string" for name in names)


def _envelope_schema(lines_type: str) -> str:
    part_schema = f"struct<seal: string, {_string_fields_ddl(HEADER_FIELDS)}, lines: {lines_type}>"
    return f"struct<corrupt: string, parts: array<{part_schema}>>"


_LINE_SCHEMA = f"struct<{_string_fields_ddl(LINE_FIELDS)}>"
_ENVELOPE_SCHEMA = _envelope_schema(f"array<{_LINE_SCHEMA}>")


def _parse_envelope_leniently(envelope_json: Column) -> Column:
    """Parse an envelope as strings at every level, so that type mismatches cannot fail the parse."""
    # Once parsed as a string, a JSON object is indistinguishable from a string containing one. To
    # tell them apart, prefix every string with "_" in a copy of the body.
    prefixed_body = regexp_replace("body", _JSON_STRING, '"_$1"')
    prefixed_lines = from_json(
        from_json(prefixed_body, "_lines string")["_lines"], "array<string>"
    )

    def parse_line(prefixed_line: Column, raw_line: Column) -> Column:
        return when(prefixed_line.startswith("{"), from_json(raw_line, _LINE_SCHEMA))

    def with_parsed_lines(part: Column) -> Column:
        raw_lines = from_json(part.lines, "array<string>")
        return part.withField("lines", zip_with(prefixed_lines, raw_lines, parse_line))

    envelope = from_json(envelope_json, _envelope_schema("string"), _STRICT_JSON)
    return envelope.withField("parts", transform(envelope.parts, with_parsed_lines))


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``doc`` struct, which is null unless the body is exactly one JSON object.

    ``doc.lines`` is null unless it is an array, and elements that are not objects are null. For
    duplicate keys, the last value is used.
    """
    # Spark's parsers ignore anything after the first JSON value. To detect trailing content, wrap
    # the body in an array with a sentinel, which only comes second if the body is one whole value.
    sentinel = xxhash64("body").cast("string")
    envelope_json = concat(
        lit('{"parts":['), "body", lit(',{"seal":"'), sentinel, lit('"}]}')
    )
    # Fall back to the slower variant parser when from_json hits a type mismatch or would round a
    # long number to a double. That parser rejects duplicate keys, which need the lenient parser.
    fast_parse = col("envelope")
    is_reliable = fast_parse.corrupt.isNull() & ~col("body").rlike(_LONG_NUMBER)
    fallback = coalesce(
        try_parse_json(envelope_json).try_cast(_ENVELOPE_SCHEMA),
        _parse_envelope_leniently(envelope_json),
    )
    parsed = requests.withColumn(
        "envelope", from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON)
    )
    parsed = parsed.withColumn(
        "envelope", when(is_reliable, fast_parse).otherwise(fallback)
    )

    parts = col("envelope.parts")
    is_well_formed = (
        isnull("envelope.corrupt")
        & (size(parts) == 2)
        & (get(parts, 1).seal == sentinel)
    )
    # Using a generator stops the optimizer from inlining the parse into every downstream filter.
    doc = explode(array(when(is_well_formed, get(parts, 0))))
    return parsed.withColumn("doc", doc).drop("envelope")


def check_required_fields(parsed: DataFrame) -> DataFrame:
    """Check that required fields are present, adding ``verdict`` and ``bad_line_index``."""

    def is_missing_id(raw_id: Column) -> Column:
        return raw_id.isNull() | raw_id.rlike(_ZERO)

    def is_invalid_line(line: Column) -> Column:
        is_missing_measure = line.qty.isNull() | line.unit_price.isNull()
        return (
            is_missing_measure
            | is_missing_id(line.prd_id)
            | is_missing_id(line.shp_stat_id)
        )

    ids = array_compact(array(*(f"doc.{name}" for name in HEADER_IDS)))
    has_header = (size(ids) == len(HEADER_IDS)) & has_lines()
    first_invalid_index = (
        array_position(transform("doc.lines", is_invalid_line), True).cast("int") - 1
    )
    checked = parsed.withColumn("bad_line_index", when(has_header, first_invalid_index))

    index = col("bad_line_index")
    validation_status = (
        when(isnull("doc"), "malformed")
        .when(index.isNull(), "bad_header")
        .when(index >= 0, "bad_line")
        .otherwise("ok")
    )
    return checked.withColumns(
        {"verdict": validation_status, "bad_line_index": when(index >= 0, index)}
    )


def has_lines() -> Column:
    return array_size("doc.lines") > 0


def order_totals() -> dict[str, Column]:
    """Return expressions for the gross amount and total discount of a document's lines.

    Values are summed as doubles in line order, as the clients do, so that the totals match to the
    cent. A missing operand counts as 0; a non-numeric one makes the total null.
    """

    def parse_operand(raw_value: Column) -> Column:
        return when(raw_value.isNull(), 0.0).otherwise(as_number(raw_value, "double"))

    def add_gross(total: Column, line: Column) -> Column:
        return total + parse_operand(line.qty) * parse_operand(line.unit_price)

    def add_discount(total: Column, line: Column) -> Column:
        return total + parse_operand(line.discount)

    return {
        name: aggregate(
            "doc.lines", lit(0.0), add, lambda total: round_to_cents(total, PRICE)
        )
        for name, add in {
            "total_amount": add_gross,
            "total_discount": add_discount,
        }.items()
    }


def header_values() -> dict[str, Column]:
    """Return a document's ``ord_hdr`` values. Missing values get defaults; invalid ones are null."""
    doc = col("doc")
    values = {
        name: as_number(doc[name], _HEADER_TYPES[name])
        for name in HEADER_FIELDS
        if name != "order_date"
    }
    for name, computed in order_totals().items():
        values[name] = when(doc[name].isNull(), computed).otherwise(values[name])
    order_date = when(doc.order_date != "", as_utc_time(doc.order_date))
    return {
        **values,
        "order_date": order_date.otherwise(truncate_to_seconds("received_at")),
    }


def explode_order_lines(
    parsed: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``doc.lines`` into rows of ``ord_dtl`` values, numbered per document.

    A value that is invalid for its column is null, and ``misfit`` names the first such field.
    """
    line = col("line")
    raw_values = {name: line[name] for name in LINE_FIELDS}
    raw_values["discount"] = coalesce(line.discount, lit("0"))
    raw_values["comment_text"] = when(line.comment_text != "", line.comment_text)

    def coerce_field(name: str) -> Column:
        if limit := TEXT_LIMITS["ord_dtl"].get(name):
            return when(octet_length(raw_values[name]) <= limit, raw_values[name])
        return as_number(raw_values[name], _LINE_TYPES[name])

    elements = posexplode("doc.lines").alias("line_index", "line")
    invalid_fields = (
        when(raw.isNotNull() & isnull(name), name) for name, raw in raw_values.items()
    )
    typed = (
        parsed.select("doc_id", *passthrough_cols, elements)
        .withColumns({name: coerce_field(name) for name in LINE_FIELDS})
        .withColumn("misfit", coalesce(*invalid_fields))
        .drop("line")
    )
    return fill_sequence(Scan.over_small_groups(typed, ["line_index"], by=["doc_id"]))


def _parsed_inbox(spark: SparkSession, source: str) -> DataFrame:
    return parse_requests(
        deduplicate_feed(open_tables(spark, source)["order_inbox"], "doc_id")
    )


def _posted_order_id() -> Column:
    return as_number(col("doc.ord_id"), _HEADER_TYPES["ord_id"]).alias("ord_id")


@job
def order_doc_validation(spark: SparkSession, source: str) -> DataFrame:
    """Classify each request as ``malformed``, ``bad_header``, ``bad_line`` or ``ok``.

    A header requires its three ids and at least one line. A line requires a quantity, a price, and
    non-zero product and shipping status ids. Column types and table constraints are not checked.
    """
    checked = check_required_fields(_parsed_inbox(spark, source))
    line_count = when(col("verdict").isin("bad_line", "ok"), array_size("doc.lines"))
    return checked.select(
        "doc_id", "verdict", "bad_line_index", line_count.alias("line_count")
    )


@job
def order_doc_headers(spark: SparkSession, source: str) -> DataFrame:
    """Extract the header row from each request that has lines, including invalid requests.

    A missing order date defaults to the time the request was received, and missing totals are
    computed from the lines. Values that are invalid for their column are null.
    """
    headers = (
        _parsed_inbox(spark, source).filter(has_lines()).withColumns(header_values())
    )
    return headers.select("doc_id", *HEADER_FIELDS)


@job
def order_doc_lines(spark: SparkSession, source: str) -> DataFrame:
    """Extract the order lines from each request, including invalid requests.

    A line without a valid ``seq`` is numbered after the highest preceding one, and a missing
    discount defaults to 0. Values that are invalid for their column are null.
    """
    lines = explode_order_lines(_parsed_inbox(spark, source), _posted_order_id())
    return lines.select("doc_id", "line_index", "ord_id", *LINE_FIELDS)


@job
def order_id_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """List the submitted order ids that appear in multiple requests or already exist in ``ord_hdr``.

    A single distinct body indicates a client retry; several indicate conflicting requests.
    """
    requests = _parsed_inbox(spark, source).select("doc_id", "body", _posted_order_id())
    per_order = (
        requests.filter(isnotnull("ord_id"))
        .groupBy("ord_id")
        .agg(
            count("*").alias("requests"),
            count_distinct(unhex(sha2("body", 256))).alias("distinct_bodies"),
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
        )
    )
    existing_orders = open_tables(spark, source)["ord_hdr"]
    flagged = flag_key_exists(per_order, existing_orders, "ord_id", "already_stored")
    return flagged.filter("requests > 1 OR already_stored")
