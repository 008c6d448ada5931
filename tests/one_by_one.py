"""Inserts done the slow, obvious way, one request after another, to check the jobs against."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from cohortloom import model
from cohortloom.model import Default, Field, Table
from tests.support import read_rows


class InvalidValueError(Exception):
    """A value doesn't fit its column; the argument says why."""


def read_requests(folder: str, inbox: Table) -> list[dict]:
    """The distinct requests in order of arrival."""
    by_id = {row["request_id"]: row for row in read_rows(folder, inbox)}
    return [by_id[request_id] for request_id in sorted(by_id)]


def parse_json_object(body: str | None) -> dict | None:
    """The members of a strict JSON object, with numbers as written."""

    def unique(pairs: list) -> dict:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        parsed = json.loads(
            body or "",
            object_pairs_hook=unique,
            parse_int=str,
            parse_float=str,
            parse_constant=int,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def round_half_up(number: Decimal, places: int) -> Decimal:
    return number.quantize(Decimal(10) ** -places, ROUND_HALF_UP, Context(prec=200))


def parse_value(sent: object, field: Field) -> object:
    if sent is None:
        return None
    if isinstance(sent, list | dict):
        raise InvalidValueError("unreadable")
    text = json.dumps(sent) if isinstance(sent, bool) else sent
    if field.type == "string":
        if field.max_length is not None and len(text) > field.max_length:
            raise InvalidValueError("too_long")
        return text
    if field.type in ("date", "timestamp_ntz"):
        return _parse_temporal(text, field.type)
    if field.type in ("int", "bigint"):
        _require_format(r"-?[0-9]+", text)
        limit = 2**31 if field.type == "int" else 2**63
        number = int(text)
        fits = -limit <= int(text) < limit
    else:
        _require_format(r"-?[0-9]+(\.[0-9]+)?", text)
        digits, places = map(int, re.findall(r"\d+", field.type))
        number = round_half_up(Decimal(text), places)
        fits = abs(number) < 10 ** (digits - places)
    if not fits:
        raise InvalidValueError("overflow")
    return number


def validate_fields(sent: dict, table: Table) -> tuple[dict, dict[str, dict]]:
    """The values that can be read, and the findings by outcome and column."""
    values = {}
    findings = {"type": {}, "null": {}, "range": {}}
    for field in table.fields:
        try:
            value = values[field.name] = parse_value(sent.get(field.name), field)
        except InvalidValueError as misfit:
            values[field.name], findings["type"][field.name] = None, misfit.args[0]
            continue
        if value is None:
            optional = field.nullable or field.default is Default.NEXT_ID
            if not optional and (field.name in sent or field.default is None):
                findings["null"][field.name] = (
                    "null" if field.name in sent else "omitted"
                )
        elif _is_out_of_range(value, field):
            findings["range"][field.name] = value
    return values, findings


def validate_requests(folder: str) -> list[tuple[dict, Table, dict, dict, dict]]:
    """Per request with a known table and an object body: itself, table, sent, values, findings."""
    tables = {table.name: table for table in model.RECORD_TABLES}
    return [
        (request, table, sent, *validate_fields(sent, table))
        for request in read_requests(folder, model.INBOX_RECORDS)
        if (table := tables.get(request["table_name"]))
        and (sent := parse_json_object(request["body"])) is not None
    ]


def read_stored_keys(folder: str, table: Table) -> set[tuple]:
    return {
        tuple(row[column] for column in table.key) for row in read_rows(folder, table)
    }


def simulate_load(
    folder: str, tables: Sequence[Table]
) -> dict[int, tuple[str, str, dict | None]]:
    """Per request id: its table's name, its outcome and, if accepted, the row it inserts."""
    keys = {table.name: read_stored_keys(folder, table) for table in tables}
    requests = read_requests(folder, model.INBOX_RECORDS)
    return {
        request["request_id"]: (table.name, *_insert(request, table, keys))
        for table in tables
        for request in requests
        if request["table_name"] == table.name
    }


def append_line_batches(folder: str) -> tuple[list[tuple], list[tuple]]:
    """One (batch_id, requests, outcome, appended) per batch, and the appended lines."""
    taken = read_stored_keys(folder, model.ORDER_ITEMS)
    orders = read_stored_keys(folder, model.ORDERS)
    products = read_stored_keys(folder, model.PRODUCTS)
    batches = defaultdict(list)
    for request in read_requests(folder, model.INBOX_ORDER_ITEMS):
        if request["discount_omitted"]:
            request["discount_pct"] = 0
        sent = {
            column: None if value is None else str(value)
            for column, value in request.items()
        }
        batches[request["batch_id"]].append(validate_fields(sent, model.ORDER_ITEMS))

    report, appended = [], []
    for batch_id, lines in sorted(batches.items()):
        keys = [(values["order_id"], values["product_id"]) for values, _ in lines]
        faults = [
            kind for kind in ("type", "null", "range") if any(f[kind] for _, f in lines)
        ]
        if len(set(keys)) < len(keys) or not taken.isdisjoint(keys):
            faults.append("duplicate")
        if any(
            (order,) not in orders or (product,) not in products
            for order, product in keys
        ):
            faults.append("orphan")
        if not faults:
            taken.update(keys)
            appended += [tuple(values.values()) for values, _ in lines]
        report.append(
            (
                batch_id,
                len(lines),
                (*faults, "accepted")[0],
                0 if faults else len(lines),
            )
        )
    return report, appended


def _insert(
    request: dict, table: Table, keys: dict[str, set]
) -> tuple[str, dict | None]:
    sent = parse_json_object(request["body"])
    if (
        sent is None
        or set(sent) - set(table.columns)
        or (table.assigns_ids and "id" in sent)
    ):
        return "malformed", None
    row, findings = validate_fields(sent, table)
    for outcome, columns in findings.items():
        if columns:
            return outcome, None
    key = tuple(row[column] for column in table.key)
    if not table.assigns_ids and key in keys[table.name]:
        return "duplicate", None
    for field in table.foreign_keys:
        parent = (row[field.name],)
        is_itself = field.parent == table.name and parent == key
        if parent != (None,) and parent not in keys[field.parent] and not is_itself:
            return "orphan", None
    keys[table.name].add(key)
    defaults = {Default.INSERT_TIME: request["received_at"], Default.ZERO: 0}
    for field in table.fields:
        if field.name not in sent:
            row[field.name] = defaults.get(field.default)
    return "accepted", row


def _parse_temporal(text: str, type_name: str) -> date | datetime:
    clock = (
        r"( ([01][0-9]|2[0-3])(:[0-9]{2}){2}(\.[0-9]{1,6})?)?"
        if type_name != "date"
        else ""
    )
    _require_format(r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + clock, text)
    try:
        return (date if type_name == "date" else datetime).fromisoformat(text)
    except ValueError:
        raise InvalidValueError("unreadable") from None


def _require_format(pattern: str, text: str) -> None:
    if not re.fullmatch(pattern, text):
        raise InvalidValueError("unreadable")


def _is_out_of_range(value: object, field: Field) -> bool:
    too_small = field.minimum is not None and value < field.minimum
    return too_small or (field.maximum is not None and value > field.maximum)
