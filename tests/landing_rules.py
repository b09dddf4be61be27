"""A plain-Python statement of the landing rules, used as a brute-force check.

It parses each page body with ``json`` and applies the field rules item by
item, independently of the Spark VARIANT-based parsers.
"""

import json


def _s(v):
    return v if isinstance(v, str) else None


def _nonempty(v):
    return isinstance(v, str) and v != ""


def _load(body):
    try:
        return True, json.loads(body)
    except (TypeError, ValueError):
        return False, None


def page_items(body):
    ok, doc = _load(body)
    if not ok:
        return None
    rt = doc.get("recenttracks") if isinstance(doc, dict) else None
    tr = rt.get("track") if isinstance(rt, dict) else None
    if isinstance(tr, dict):
        tr = [tr]
    return tr if isinstance(tr, list) else None


def audit(body):
    ok, doc = _load(body)
    if not ok:
        return "malformed", 0, None
    if isinstance(doc, dict) and "error" in doc and doc["error"] is not None:
        return "error", 0, _total(doc)
    items = page_items(body)
    if not items:
        return "no_plays", 0, _total(doc)
    return "ok", len(items), _total(doc)


def _total(doc):
    try:
        t = doc["recenttracks"]["@attr"]["totalPages"]
    except (KeyError, TypeError):
        return None
    t = str(t) if isinstance(t, (int, str)) and not isinstance(t, bool) else None
    return int(t) if t is not None and t.isascii() and t.isdigit() else None


def clean_item(it):
    """(now_playing, artist, track, album, timestamp, is_loved, reason) for one item."""
    if not isinstance(it, dict):
        it = {}
    attr = it.get("@attr")
    now = isinstance(attr, dict) and attr.get("nowplaying") == "true"
    a = it.get("artist")
    if isinstance(a, dict):
        artist = _s(a.get("name")) if _nonempty(a.get("name")) else _s(a.get("#text"))
    else:
        artist = _s(a)
    track = _s(it.get("name")) if _nonempty(it.get("name")) else _s(it.get("#text"))
    al = it.get("album")
    if isinstance(al, dict):
        album = _s(al.get("#text")) if _nonempty(al.get("#text")) else _s(al.get("title"))
    else:
        album = _s(al)
    strip = lambda x: x.strip() if isinstance(x, str) else None
    artist, track, album = strip(artist), strip(track), strip(album)
    album = album or None
    date = it.get("date")
    uts = date.get("uts") if isinstance(date, dict) else None
    bad_ts = False
    if uts is None:
        ts = 0
    else:
        u = str(uts)
        if u.isascii() and u.isdigit():
            ts = int(u)
        else:
            ts, bad_ts = None, True
    loved = it.get("loved") == "1"
    if not artist:
        reason = "blank_artist"
    elif not track:
        reason = "blank_track"
    elif bad_ts:
        reason = "bad_timestamp"
    else:
        reason = None
    return now, artist, track, album, ts, loved, reason


def info_answer(body):
    """(ok, album, duration_ms, global_playcount) of one metadata response."""
    ok, doc = _load(body)
    if not ok or not isinstance(doc, dict) or doc.get("error") is not None or not isinstance(doc.get("track"), dict):
        return False, None, None, None
    t = doc["track"]
    al = t.get("album")
    album = None
    if isinstance(al, dict):
        if _nonempty(al.get("title")):
            album = al["title"]
        elif _nonempty(al.get("#text")):
            album = al["#text"]

    def num(v):
        return int(v) if isinstance(v, str) and v.isascii() and v.isdigit() else 0

    return True, album, num(t.get("duration")), num(t.get("playcount"))
