"""The mail jobs against a plain-Python computation of the same rules, message by
message, over the odd tables (small, with nulls, repeats and broken files)."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from orderlake.plans import mail
from orderlake.sources import decode
from tests.compare import rows_of


def _decoded_rows(data_dir):
    table = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    for uid, content in zip(table["uid"], table["content"]):
        if content is None:
            continue
        for index, _t, disp, name, part in decode.walk_parts(content):
            if not decode.is_accepted(disp, name):
                continue
            columns, rows, error = decode.decode_payload(decode.extension(name), decode.part_payload(part))
            if error is None:
                for i, row in enumerate(rows):
                    yield (uid, index, i), columns, row


def _date(text):
    shapes = ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
              (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y"))
    for shape, fmt in shapes:
        if text is not None and re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                pass
    return None


def _cold_quantity(text):
    if text is not None and re.fullmatch(r"-?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def _cold_price(text):
    if text is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return float(text)
    return float("nan") if text == "NaN" else None


def _hot_amount(text, present):
    if not present:
        return 0.0
    if text is None:
        return None
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text)
    low = text.lower()
    if re.fullmatch(r"[+-]?nan", low):
        return float("nan")
    if re.fullmatch(r"\+?inf(inity)?", low):
        return float("inf")
    if re.fullmatch(r"-inf(inity)?", low):
        return float("-inf")
    return None


def _ok(x):
    return x is not None and math.isfinite(x)


@pytest.fixture(scope="module")
def odd_rows(data_root):
    data_dir = os.path.join(data_root, "odd")
    return data_dir, sorted(_decoded_rows(data_dir), key=lambda r: r[0])


def test_mail_to_gold(spark, odd_rows):
    data_dir, rows = odd_rows
    latest = {}
    for arrival, _columns, r in rows:
        if r["order_id"] is None or r["product"] is None:
            continue
        latest[r["order_id"]] = (
            r["order_id"], r["customer_id"], r["product"], r["category"] if r["category"] is not None else "Unknown",
            _cold_quantity(r["quantity"]), _cold_price(r["unit_price"]), r["order_date"],
            r["status"] if r["status"] is not None else "Unknown", _date(r["order_date"]) or dt.date(1970, 1, 1),
        )
    got = mail.mail_to_gold(spark, data_dir, database="brute_force")
    assert rows_of(tuple(x) for x in got.collect()) == rows_of(latest.values())


def test_mail_live_orders_and_alerts(spark, odd_rows):
    data_dir, rows = odd_rows
    latest, alerts = {}, 0
    for _arrival, columns, r in rows:
        if r["order_id"] is None:
            continue
        q = _hot_amount(r["quantity"], "quantity" in columns)
        p = _hot_amount(r["unit_price"], "unit_price" in columns)
        if not (_ok(q) and _ok(p)):
            continue
        status = r["status"] if "status" in columns and r["status"] is not None else "unknown"
        latest[r["order_id"]] = (r["order_id"], status, round(q * p, 2))
        alerts += q * p > 1000.0
    got = mail.mail_live_orders(spark, data_dir)
    assert {x.order_id: x.status for x in got.collect()} == {k: v[1] for k, v in latest.items()}
    totals = {x.order_id: float(x.total) for x in got.collect()}
    assert all(abs(totals[k] - v[2]) <= 0.0101 for k, v in latest.items())
    assert mail.mail_alerts(spark, data_dir).count() == alerts


def test_parse_arrivals(spark, data_root):
    import json
    from urllib.parse import unquote_plus

    data_dir = os.path.join(data_root, "odd")
    messages = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    outcome = {}
    for uid, day, content in zip(messages["uid"], messages["ingest_date"], messages["content"]):
        if content is None:
            continue
        parsed = skipped = failed = 0
        for _i, _t, disp, name, part in decode.walk_parts(content):
            if disp != "attachment":
                continue
            ext = decode.extension(name)
            if ext not in ("csv", "json", "parquet"):
                skipped += 1
            elif decode.decode_payload(ext, decode.part_payload(part))[2] is None:
                parsed += 1
            else:
                failed += 1
        outcome[f"raw/{day:%Y/%m/%d}/{uid}.eml"] = (parsed, skipped, failed)
    events = pq.read_table(os.path.join(data_dir, "arrival_events.parquet")).to_pydict()
    want = []
    for event_id, body in zip(events["event_id"], events["body"]):
        totals = [0, 0, 0]
        for record in json.loads(body).get("Records") or []:
            key = unquote_plus(record["s3"]["object"]["key"])
            counts = outcome.get(key, (0, 0, 1))
            totals = [a + b for a, b in zip(totals, counts)]
        want.append((event_id, *totals))
    got = mail.parse_arrivals(spark, data_dir)
    assert rows_of(tuple(x) for x in got.collect()) == rows_of(want)


def test_silver_and_failures(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    messages = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    stored, failed, holders = {}, set(), {}
    for uid, day, content in zip(messages["uid"], messages["ingest_date"], messages["content"]):
        if content is None:
            continue
        for index, _t, disp, name, part in decode.walk_parts(content):
            if not decode.is_accepted(disp, name):
                continue
            ext = decode.extension(name)
            payload = decode.part_payload(part)
            stored[(uid, index)] = len(payload)
            key = f"silver/{ext}/{day:%Y/%m/%d}/{name}"
            holders.setdefault(key, set()).add((uid, index))
            if decode.decode_payload(ext, payload)[2] is not None:
                failed.add((uid, index))
    landed = mail.land_silver(spark, data_dir).collect()
    assert {(r.uid, r.part_index): r.payload_length for r in landed} == stored
    assert {(r.uid, r.part_index) for r in mail.failed_attachments(spark, data_dir).collect()} == failed
    collisions = {r.silver_key: (r.n_attachments, list(r.uids)) for r in mail.silver_name_collisions(spark, data_dir).collect()}
    want = {k: (len(v), sorted({uid for uid, _ in v})) for k, v in holders.items() if len(v) >= 2}
    assert collisions == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_attachment_format_mix(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    messages = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    want = {}
    for uid, day, content in zip(messages["uid"], messages["ingest_date"], messages["content"]):
        if content is None:
            continue
        for _index, _t, disp, name, part in decode.walk_parts(content):
            if not decode.is_accepted(disp, name):
                continue
            ext = decode.extension(name)
            _columns, rows, error = decode.decode_payload(ext, decode.part_payload(part))
            n, failed, decoded = want.get((ext, day), (0, 0, 0))
            want[(ext, day)] = (n + 1, failed + (error is not None), decoded + (len(rows) if error is None else 0))
    got = {
        (r.ext, r.ingest_date): (r.attachments, r.failed, r.rows, r.failure_rate)
        for r in mail.attachment_format_mix(spark, data_dir).collect()
    }
    assert got == {k: (n, f, d, f / n) for k, (n, f, d) in want.items()}


def test_sender_quality(spark, odd_rows):
    data_dir, rows = odd_rows
    messages = pq.read_table(os.path.join(data_dir, "mailbox_messages.parquet")).to_pydict()
    want, group, holder = {}, {}, {}
    for uid, day, content in zip(messages["uid"], messages["ingest_date"], messages["content"]):
        if content is None:
            continue
        header = re.search(rb"^From: .*<(.*)>", content, re.MULTILINE)
        group[uid] = (header[1].decode().lower(), day.replace(day=1))
        counts = want.setdefault(group[uid], [0] * 8)
        counts[0] += 1
        for _index, _t, disp, name, part in decode.walk_parts(content):
            if decode.is_accepted(disp, name):
                counts[1] += 1
                counts[2] += decode.decode_payload(decode.extension(name), decode.part_payload(part))[2] is not None
    for arrival, _columns, r in rows:
        counts = want[group[arrival[0]]]
        complete = r["order_id"] is not None and r["product"] is not None
        price = _cold_price(r["unit_price"])
        counts[3] += 1
        counts[4] += not complete
        counts[5] += _date(r["order_date"]) is None
        counts[6] += _cold_quantity(r["quantity"]) is None or price is None or math.isnan(price)
        if complete:
            holder[r["order_id"]] = group[arrival[0]]
    for key in holder.values():
        want[key][7] += 1
    assert {(r.sender, r.month): list(r[2:]) for r in mail.sender_quality(spark, data_dir).collect()} == want


def test_sender_is_the_first_address_of_the_message_itself():
    # made-up headers
    def first(header):
        return next(decode.walk_parts(header + b"Subject: x\r\n\r\nFrom: body@x.example\r\n"))[4]

    assert decode.sender(first(b'From: "Doe, J" <J.Doe@X.example>, b@x.example\r\n')) == "j.doe@x.example"
    assert decode.sender(first(b"From: plain@x.example\r\n")) == "plain@x.example"
    assert decode.sender(first(b"From: nobody\r\n")) is None
    assert decode.sender(first(b"From: <>\r\n")) is None
    assert decode.sender(first(b"")) is None
