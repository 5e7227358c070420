"""Sequential reference implementation of the ingestion rules, used to verify the Spark jobs."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

from tests.support import read_rows

DECIMALS = {
    "total_amount": (10, 2),
    "total_discount": (10, 2),
    "qty": (18, 4),
    "unit_price": (10, 2),
    "discount": (5, 2),
    "rating": (2, 1),
}
LINE_FIELDS = (
    "seq qty unit_price discount comment_text rating prd_id shp_stat_id".split()
)


def read_deduplicated_feed(export: str | Path, feed: str, id_column: str) -> list[dict]:
    rows_by_id = {row[id_column]: row for row in read_rows(export, feed)}
    return [rows_by_id[row_id] for row_id in sorted(rows_by_id)]


def known_ids(export: str | Path) -> dict[str, set[int]]:
    ids = defaultdict(set)
    for table, column in [
        ("ord_hdr", "ord_id"),
        ("app_user", "usr_id"),
        ("product", "prd_id"),
    ]:
        ids[column] = {row[column] for row in read_rows(export, table)}
    for code in read_rows(export, "lookup_code"):
        ids[f"{code['kind']}_id"].add(code["code_id"])
    return ids


def parse(body: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        doc = json.loads(
            body, parse_float=Decimal, parse_int=Decimal, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None
    return doc if isinstance(doc, dict) else None


def extract_line_objects(doc: dict | None) -> list[dict]:
    lines = (doc or {}).get("lines")
    return (
        [e if isinstance(e, dict) else {} for e in lines]
        if isinstance(lines, list)
        else []
    )


def number(value) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", value):
        return Decimal(value)
    return Decimal(value) if type(value) in (Decimal, int) else None


def fit(column: str, value):
    if column == "comment_text":
        text = (
            value if isinstance(value, str | None) else json.dumps(value, default=float)
        )
        return text if text and len(text.encode()) <= 255 else None
    value = number(value)
    if value is None or abs(value) > 2**63:
        return None
    if column not in DECIMALS:
        return int(value) if value == int(value) and value < 2**63 else None
    precision, scale = DECIMALS[column]
    rounded = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return rounded if abs(rounded) < 10 ** (precision - scale) else None


def normalize_numeric_comments(rows: list[tuple]) -> list[tuple]:
    """Normalize numeric strings, since a numeric comment may be serialized as 1e9 or 1.0E9."""

    def normalize_cell(cell):
        is_numeric = isinstance(cell, str) and re.fullmatch(
            r"-?[\d.]+([eE][+-]?\d+)?", cell
        )
        return str(float(cell)) if is_numeric else cell

    return [tuple(map(normalize_cell, row)) for row in rows]


def validate_document(doc: dict | None) -> tuple[str, int | None, int | None]:
    lines = extract_line_objects(doc)
    if doc is None:
        return "malformed", None, None
    if not lines or any(
        doc.get(name) is None for name in ("ord_id", "usr_id", "pay_stat_id")
    ):
        return "bad_header", None, None
    for index, line in enumerate(lines):
        ids = [line.get("prd_id"), line.get("shp_stat_id")]
        if None in [*ids, line.get("qty"), line.get("unit_price")] or 0 in map(
            number, ids
        ):
            return "bad_line", index, len(lines)
    return "ok", None, len(lines)


def order_date(text, received_at: datetime) -> datetime | None:
    try:
        timestamp = received_at if text in (None, "") else datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    timestamp = timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp
    return timestamp.replace(microsecond=0, tzinfo=None)


def total(doc: dict, column: str, *factors: str) -> Decimal | None:
    if doc.get(column) is not None:
        return fit(column, doc[column])
    running_total = 0.0
    for line in extract_line_objects(doc):
        operands = [
            0 if line.get(name) is None else number(line[name]) for name in factors
        ]
        if None in operands:
            return None
        running_total += math.prod(map(float, operands))
    return fit(column, Decimal(math.floor(100 * running_total + 0.5)) / 100)


def parse_header_row(doc: dict, received_at: datetime) -> dict:
    return {
        "ord_id": fit("ord_id", doc.get("ord_id")),
        "order_date": order_date(doc.get("order_date"), received_at),
        "usr_id": fit("usr_id", doc.get("usr_id")),
        "pay_stat_id": fit("pay_stat_id", doc.get("pay_stat_id")),
        "total_amount": total(doc, "total_amount", "qty", "unit_price"),
        "total_discount": total(doc, "total_discount", "discount"),
    }


def parse_line_rows(doc: dict | None) -> tuple[list[dict], bool]:
    """Return the order lines with sequence numbers, and whether all values fit their column types."""
    rows, all_valid = [], True
    for line in extract_line_objects(doc):
        raw = {name: line.get(name) for name in LINE_FIELDS}
        if raw["discount"] is None:
            raw["discount"] = Decimal(0)
        if raw["comment_text"] == "":
            raw["comment_text"] = None
        row = {name: fit(name, value) for name, value in raw.items()}
        all_valid &= all(raw[name] is None or row[name] is not None for name in raw)
        if row["seq"] is None:
            row["seq"] = max((previous["seq"] for previous in rows), default=0) + 1
        rows.append(row)
    return rows, all_valid


def ingest(export: str | Path) -> tuple[list[tuple], list[dict], list[dict]]:
    """Return the outcome of each posted order, and the headers and lines to insert."""
    ids = known_ids(export)
    outcomes, new_headers, new_lines = [], [], []
    for request in read_deduplicated_feed(export, "order_inbox", "doc_id"):
        doc, status = parse(request["body"]), "invalid"
        if validate_document(doc)[0] == "ok":
            header = parse_header_row(doc, request["received_at"])
            lines, is_valid = parse_line_rows(doc)
            is_valid &= None not in header.values()
            is_valid &= len({line["seq"] for line in lines}) == len(lines)
            is_valid &= all(
                header[name] in ids[name] for name in ("usr_id", "pay_stat_id")
            )
            for line in lines:
                is_valid &= all(
                    line[name] in ids[name] for name in ("prd_id", "shp_stat_id")
                )
            is_duplicate = header["ord_id"] in ids["ord_id"]
            status = "conflict" if is_duplicate else "accepted" if is_valid else "error"
        confirmation = (None, None, None)
        if status == "accepted":
            confirmation = (
                header["ord_id"],
                header["total_amount"],
                header["total_discount"],
            )
            ids["ord_id"].add(header["ord_id"])
            audit = {
                "created_at": request["received_at"],
                "updated_at": request["received_at"],
            }
            new_headers.append(header | audit)
            new_lines += [{"ord_id": header["ord_id"]} | line | audit for line in lines]
        outcomes.append((request["doc_id"], status, *confirmation))
    return outcomes, new_headers, new_lines


def append_lines(export: str | Path) -> tuple[list[tuple], list[dict]]:
    """Return the outcome of each order line entry, and the lines to insert."""
    ids = known_ids(export)
    seqs_by_order = defaultdict(set)
    for line in read_rows(export, "ord_dtl"):
        seqs_by_order[line["ord_id"]].add(line["seq"])
    outcomes, new_lines = [], []
    for entry in read_deduplicated_feed(export, "ord_dtl_entry", "entry_id"):
        foreign_keys = ("ord_id", "prd_id", "shp_stat_id")
        row = {name: fit(name, entry[name]) for name in ("ord_id", *LINE_FIELDS)}
        used_seqs = seqs_by_order[entry["ord_id"]]
        seq = None
        if any(entry[name] is None for name in foreign_keys):
            status = "missing_value"
        elif any(entry[name] not in (None, "") and row[name] is None for name in row):
            status = "too_large"
        elif any(entry[name] not in ids[name] for name in foreign_keys):
            status = "unknown_parent"
        elif entry["seq"] in used_seqs:
            status = "duplicate_seq"
        else:
            status = "appended"
            seq = (
                max(used_seqs, default=0) + 1 if entry["seq"] is None else entry["seq"]
            )
            used_seqs.add(seq)
            audit = {
                "created_at": entry["received_at"],
                "updated_at": entry["received_at"],
            }
            new_lines.append(row | {"seq": seq} | audit)
        outcomes.append((entry["entry_id"], status, entry["ord_id"], seq))
    return outcomes, new_lines


def edit_catalog(export: str | Path) -> tuple[list[tuple], dict[str, list[dict]]]:
    """Return each catalog edit's outcome, and the updated shop, product and campaign tables."""
    keys = {"shop": "shop_id", "product": "prd_id", "campaign": "cmp_id"}
    tables = {
        name: {row[keys[name]]: row for row in read_rows(export, name)} for name in keys
    }
    ids = defaultdict(
        set, app_user={row["usr_id"] for row in read_rows(export, "app_user")}
    )
    for code in read_rows(export, "lookup_code"):
        ids[code["kind"]].add(code["code_id"])
    foreign_keys = {
        "shop": {"usr_id": ids["app_user"]},
        "product": {
            "cat_id": ids["category"],
            "prd_type_id": ids["prd_type"],
            "shop_id": tables["shop"],
        },
        "campaign": {"period_id": ids["period"]},
    }
    campaign_products = read_rows(export, "cmp_prd")
    child_rows = {
        "shop": tables["product"].values(),
        "product": read_rows(export, "ord_dtl") + campaign_products,
        "campaign": campaign_products,
    }

    def apply_edit(edit: dict, entity: str, entity_id: int | None) -> str:
        if entity_id is None:
            return "missing_value"
        table = tables[entity]
        if edit["is_deleted"]:
            if entity_id not in table:
                return "not_found"
            if any(child[keys[entity]] == entity_id for child in child_rows[entity]):
                return "in_use"
            del table[entity_id]
            return "deleted"
        name, description = (
            (edit[column] or "").encode() for column in ("name", "description")
        )
        if any(edit[column] is None for column in foreign_keys[entity]):
            return "missing_value"
        if entity != "campaign" and not name:
            return "missing_value"
        if len(name) > 100 or entity == "product" and len(description) > 255:
            return "too_large"
        if any(
            edit[column] not in valid_ids
            for column, valid_ids in foreign_keys[entity].items()
        ):
            return "unknown_parent"
        other_rows = (row for row_id, row in table.items() if row_id != entity_id)
        if entity == "shop" and any(
            other["usr_id"] == edit["usr_id"] for other in other_rows
        ):
            return "owner_taken"
        status = "replaced" if entity_id in table else "added"
        audit = {
            column: edit[column] or edit["received_at"]
            for column in ("created_at", "updated_at")
        }
        table[entity_id] = {**edit, **audit, "shop_name": edit["name"]}
        return status

    outcomes = []
    for edit in read_deduplicated_feed(export, "catalog_edit", "edit_id"):
        target = edit["entity"], edit.get(keys.get(edit["entity"]))
        outcomes.append((edit["edit_id"], *target, apply_edit(edit, *target)))
    return outcomes, {name: list(table.values()) for name, table in tables.items()}
