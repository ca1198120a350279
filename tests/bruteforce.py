"""Plain-Python replays of change logs, used as the expected answers."""

from __future__ import annotations

from collections import defaultdict


def written(cell) -> bool:
    return cell is not None and cell.get("set") is not False


def events_by_key(rows: list[dict], key: str) -> dict:
    """Distinct events (by __seq) per key, ordered by (time, sequence)."""
    seen = {}
    for r in rows:
        seen[r["__seq"]] = r
    out = defaultdict(list)
    for r in seen.values():
        out[r[key]["value"] if r[key] is not None else None].append(r)
    for evs in out.values():
        evs.sort(key=lambda r: (r["__source_ts_ms"], r["__seq"]))
    return out


def replay(evs: list[dict], columns: list[str]):
    """States after each event: (live, {column: value})."""
    live = False
    values = {c: None for c in columns}
    states = []
    for e in evs:
        if e["__op"] == "d":
            live = False
            values = {c: None for c in columns}
        else:
            live = True
            for c in columns:
                if written(e[c]):
                    values[c] = e[c]["value"]
        states.append((live, dict(values)))
    return states


def current(rows, key, columns, as_of=None):
    out = {}
    for k, evs in events_by_key(rows, key).items():
        if as_of is not None:
            evs = [e for e in evs if e["__source_ts_ms"] <= as_of]
        if not evs:
            continue
        live, values = replay(evs, columns)[-1]
        if live:
            out[k] = values
    return out


def versions(rows, key, columns):
    """Type-2 versions: (key, version, *values, valid_from_ms, valid_to_ms, is_current)."""
    out = []
    for k, evs in events_by_key(rows, key).items():
        prev = None  # state after the previous event: None when not live, else its values
        found = []
        for e, (live, values) in zip(evs, replay(evs, columns)):
            cur = tuple(values[c] for c in columns) if live else None
            if cur == prev:
                continue
            if found and found[-1][-1] is None:
                found[-1][-1] = e["__source_ts_ms"]
            if cur is not None:
                found.append([k, len(found) + 1, *cur, e["__source_ts_ms"], None])
            prev = cur
        out += [tuple(v) + (v[-1] is None,) for v in found]
    return out
