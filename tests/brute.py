"""Plain-Python versions of the queries, row by row, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import numpy as np
import pyarrow.parquet as pq

UTC = dt.timezone.utc
STRING_FIELDS = ["track_id", "track_name", "artist", "album", "source"]
LONG_FIELDS = ["duration_ms", "event_id", "listener_id"]
FLOAT_FIELDS = ["valence", "energy", "danceability", "tempo"]
EVENT_FIELDS = ["track_id", "track_name", "artist", "album", "duration_ms", "timestamp", "source",
                "valence", "energy", "danceability", "tempo", "event_id", "listener_id"]


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse_object(text: str | None):
    """The JSON object of a text, or None (Python's json, which also reads NaN and Infinity)."""
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode(value: bytes | None) -> dict:
    """One log record's payload decoded against the event schema."""
    text = None if value is None else value.decode("utf-8", "replace")
    obj = parse_object(text) or {}
    out = {}
    for f in EVENT_FIELDS:
        v = obj.get(f)
        if f in STRING_FIELDS:
            out[f] = v if isinstance(v, str) else None
        elif f in LONG_FIELDS:
            out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
        elif f == "timestamp":
            out[f] = float(v) if _is_number(v) else None
        else:
            out[f] = float(np.float32(v)) if _is_number(v) else None
    return out


def played_at(epoch: float | None):
    if epoch is None or math.isnan(epoch) or math.isinf(epoch):
        return None
    whole = math.trunc(epoch)
    if whole < -62135596800 or whole > 253402300799:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=whole)


THRESHOLDS = [(0.7, "Happy"), (0.5, "Positive"), (0.3, "Neutral"), (0.1, "Melancholic")]


def label(valence: float | None, documented: bool = False) -> str:
    if valence is None:
        return "Sad"
    if math.isnan(valence):
        return "Happy"
    for t, name in THRESHOLDS:
        limit = float(np.float32(t)) if documented else t
        if valence > limit:
            return name
    return "Sad"


API_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z$")


def api_time(text: str | None):
    if text is None or not API_TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=UTC)
    except ValueError:
        return None


def _usable(track) -> bool:
    return (track is not None and track.get("album") is not None and bool(track.get("artists"))
            and track["artists"][0] is not None)


def _fields(track, source):
    return {"track_id": track["id"], "track_name": track["name"], "artist": track["artists"][0]["name"],
            "album": track["album"]["name"], "duration_ms": track["duration_ms"], "source": source}


def distinct_polls(polls: list[dict]) -> list[dict]:
    seen, out = set(), []
    for p in polls:
        if p["poll_id"] not in seen:
            seen.add(p["poll_id"])
            out.append(p)
    return out


def classify(p: dict) -> tuple[str, dict | None]:
    np_ = p["now_playing"]
    if np_ is not None and np_.get("is_playing") and _usable(np_.get("item")):
        return "now_playing", _fields(np_["item"], "currently_playing")
    items = (p["recent"] or {}).get("items") or []
    item = items[0] if items else None
    if item is None:
        return "nothing", None
    t = api_time(item["played_at"])
    if t is None:
        return "bad_time", None
    if p["polled_at"] - t > dt.timedelta(seconds=600):
        return "stale", None
    if not _usable(item["track"]):
        return "nothing", None
    return "history", _fields(item["track"], "recently_played")


def resolve(polls: list[dict]) -> list[dict]:
    out = []
    for p in distinct_polls(polls):
        _, ev = classify(p)
        if ev is not None:
            out.append({"poll_id": p["poll_id"], "listener_id": p["listener_id"], "polled_at": p["polled_at"], **ev})
    return out


def drop_repeats(events: list[dict], saved: dict | None = None) -> list[dict]:
    by_listener: dict = {}
    for e in events:
        by_listener.setdefault(e["listener_id"], []).append(e)
    out = []
    for lid, evs in by_listener.items():
        evs.sort(key=lambda e: (e["polled_at"], e["poll_id"]))
        before = None
        if saved is not None and saved.get(lid) is not None:
            before = saved[lid].strip()
        for e in evs:
            if e["track_id"] != before:
                out.append(e)
            before = e["track_id"]
    return out


FALLBACK = (0.5, 0.5, 0.5, 100.0)


def parse_reply(text: str | None) -> tuple:
    obj = parse_object(text.strip()) if text is not None else None
    if obj is None or "valence" not in obj or "energy" not in obj:
        return (*FALLBACK, True)
    vals = []
    for k in ("valence", "energy", "danceability", "tempo"):
        v = obj.get(k)
        vals.append(float(v) if _is_number(v) else None)
    return (*vals, False)


def latest_features(responses: list[dict]) -> dict:
    """(title, artist) -> (response_id, valence, energy, danceability, tempo, is_fallback, replies)."""
    groups: dict = {}
    for r in responses:
        groups.setdefault((r["track_name"], r["artist"]), []).append(r)
    out = {}
    for pair, rs in groups.items():
        parsed = [(r["requested_at"], r["response_id"], parse_reply(r["response"])) for r in rs]
        usable = [p for p in parsed if not p[2][4]]
        if usable:
            best = max(usable, key=lambda p: (p[0], p[1]))
            out[pair] = (best[1], *best[2][:4], False, len(rs))
        else:
            last = max(parsed, key=lambda p: (p[0], p[1]))
            out[pair] = (last[1], *FALLBACK, True, len(rs))
    return out


def f32(v):
    return None if v is None else float(np.float32(v))


def scored(events: list[dict], features: dict) -> list[dict]:
    out = []
    for e in events:
        f = features.get((e["track_name"], e["artist"]))
        scores = FALLBACK if f is None else f[1:5]
        out.append({**e, "valence": f32(scores[0]), "energy": f32(scores[1]), "danceability": f32(scores[2]),
                    "tempo": f32(scores[3]), "is_fallback": True if f is None else f[5]})
    return out


def artist_session_ids(rows: list[dict], order_keys) -> dict:
    """Consumer-style session text per row id, grouped by artist."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(r["artist"], []).append(r)
    out = {}
    for rs in groups.values():
        rs.sort(key=order_keys)
        prev = None
        for i, r in enumerate(rs):
            t = r["played_at"]
            opens = t is not None and (i == 0 or prev is None or (t - prev).total_seconds() / 60 > 30)
            out[id(r)] = t.strftime("%Y-%m-%d %H:%M:%S") if opens else None
            prev = t
    return out
