"""Plain-Python statements of job results, for jobs no SQL statement can state.

They read the landed tables with pyarrow and follow the definitions literally,
one row at a time; they are only meant for small test tables.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def epoch_ms(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def epoch_us(ts: dt.datetime) -> int:
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def tokens(text: str | None) -> list[str]:
    """The JVM's split(" "): only U+0020 separates, trailing empty pieces dropped."""
    if text is None:
        return []
    if text == "":
        return [""]
    trimmed = text.rstrip(" ")
    if trimmed == "":
        return []
    return trimmed.split(" ")


def decode(b) -> str | None:
    return None if b is None else bytes(b).decode("utf-8", "replace")


def load_cells(folder: str) -> dict:
    """Column -> {version: value}, as the loader keeps it."""
    limits = {f["family"]: f["max_versions"] for f in table(folder, "cell_families")}
    cols: dict = {}
    for c in table(folder, "cells"):
        if c["family"] not in limits or len(c["row_key"]) == 0:
            continue
        key = (bytes(c["row_key"]), c["family"], bytes(c["qualifier"]))
        versions = cols.setdefault(key, {})
        v = bytes(c["value"])
        if c["version"] not in versions or v > versions[c["version"]]:
            versions[c["version"]] = v
    return {k: dict(sorted(vs.items(), reverse=True)[:limits[k[1]]]) for k, vs in cols.items()}


def snapshot_cells(folder: str) -> dict:
    """Column -> {version: value} of the row snapshots, as a restore starts from them."""
    limits = {f["family"]: f["max_versions"] for f in table(folder, "cell_families")}
    state = {}
    for row in table(folder, "row_snapshots"):
        for family in row["families"] or []:
            for column in (family or {}).get("columns") or []:
                for entry in (column or {}).get("versions") or []:
                    parts = (row["row_key"], family["family"], column["qualifier"], (entry or {}).get("version"), (entry or {}).get("value"))
                    if None in parts or not row["row_key"] or family["family"] not in limits:
                        continue
                    versions = state.setdefault((bytes(parts[0]), parts[1], bytes(parts[2])), {})
                    versions[parts[3]] = max(versions.get(parts[3], b""), bytes(parts[4]))
    return {key: dict(sorted(versions.items(), reverse=True)[:limits[key[1]]]) for key, versions in state.items()}


def merge_changes(folder: str, state: dict | None = None, upto_ms: int | None = None):
    """(cells as (row_key, family, qualifier, version, value) rows, {change_id: reason}).

    Starts from the loaded cells unless ``state`` is given; ``upto_ms`` leaves later changes out.
    """
    limits = {f["family"]: f["max_versions"] for f in table(folder, "cell_families")}
    state = load_cells(folder) if state is None else state
    changes = {}
    for ch in table(folder, "cell_changes"):
        if upto_ms is not None and epoch_us(ch["changed_at"]) > 1000 * upto_ms:
            continue
        changes[ch["change_id"]] = ch
    rejected = {}
    valid = []
    for cid, ch in changes.items():
        op = ch["op"]
        if op not in ("put", "increment", "delete"):
            rejected[cid] = "bad_op"
        elif ch["family"] not in limits:
            rejected[cid] = "undeclared_family"
        elif len(ch["row_key"]) == 0:
            rejected[cid] = "empty_row_key"
        elif op == "put" and ch["value"] is None:
            rejected[cid] = "missing_value"
        elif op == "increment" and ch["delta"] is None:
            rejected[cid] = "missing_delta"
        else:
            valid.append(ch)
    valid.sort(key=lambda c: (epoch_us(c["changed_at"]), c["change_id"]))
    for ch in valid:
        key = (bytes(ch["row_key"]), ch["family"], bytes(ch["qualifier"]))
        versions = state.setdefault(key, {})
        if ch["op"] == "delete":
            versions.clear()
        elif ch["op"] == "put":
            v = ch["version"] if ch["version"] is not None else epoch_ms(ch["changed_at"])
            versions[v] = bytes(ch["value"])
        else:
            current = 0
            if versions:
                top = versions[max(versions)]
                if len(top) != 8:
                    rejected[ch["change_id"]] = "not_a_counter"
                    continue
                current = int.from_bytes(top, "big", signed=True)
            total = current + ch["delta"]
            assert -(1 << 63) <= total < (1 << 63)
            versions[epoch_ms(ch["changed_at"])] = total.to_bytes(8, "big", signed=True)
    rows = []
    for (rk, fam, q), versions in state.items():
        for v, x in sorted(versions.items(), reverse=True)[:limits[fam]]:
            rows.append((rk, fam, q, v, x))
    return rows, rejected


def render(value: bytes) -> str:
    if len(value) == 8:
        return str(int.from_bytes(value, "big", signed=True))
    return "[" + ",\t".join(str(b - 256 if b > 127 else b) for b in value) + "]"


def batch_reports(folder: str, topic: str = "wordfeed") -> dict[int, str]:
    """batch_id -> report message after that batch, for every batch with a word."""
    declared = {t["topic"]: t["partitions"] for t in table(folder, "topics")}
    records = {}
    for m in table(folder, "messages"):
        if m["topic"] == topic and 0 <= m["partition"] < declared.get(topic, 0):
            records[(m["partition"], m["offset"])] = m
    deltas: dict[int, dict[str, int]] = {}
    for m in records.values():
        b = epoch_ms(m["ts"]) // 2000
        for w in tokens(decode(m["value"])):
            if w:
                deltas.setdefault(b, {}).setdefault(w, 0)
                deltas[b][w] += 1
    f1 = {}
    for c in table(folder, "cells"):
        if c["family"] != "f1":
            continue
        key = (bytes(c["row_key"]), bytes(c["qualifier"]))
        cand = (c["version"], bytes(c["value"]))
        if key not in f1 or cand > f1[key]:
            f1[key] = cand
    values = {k: v[1] for k, v in f1.items()}
    totals: dict[str, int] = {}
    out = {}
    for b in sorted(deltas):
        for w, n in deltas[b].items():
            key = (w.encode("utf-8"), b"c1")
            if w not in totals:
                base = values.get(key)
                totals[w] = 0 if base is None else int.from_bytes(base, "big", signed=True)
            totals[w] += n
            values[key] = totals[w].to_bytes(8, "big", signed=True)
        lines = [decode(rk) + ":" + render(v) + "\n" for (rk, q), v in sorted(values.items())]
        out[b] = "statistics message:\n" + "".join(lines)
    return out
