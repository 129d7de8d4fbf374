"""Plain-Python restatements of the message rules, used only to check the Spark jobs."""

from __future__ import annotations

import ast
import math
from collections import defaultdict

TABLE_TYPES = {
    "stats": ["str", "int", "str"] + ["float", "float"] + ["int"] * 17,
    "regions": ["int", "str", "str", "float", "float", "int", "int", "int"],
    "age": ["int", "str", "int", "int", "int"],
}


def decode(value, table):
    """Typed fields of a list literal under the row rules, or None when invalid."""
    if value is None or not value.startswith("[") or not value.endswith("]"):
        return None
    try:
        node = ast.parse(value, mode="eval").body
    except SyntaxError:
        return None
    if not isinstance(node, ast.List):
        return None
    fields = []
    texts = []
    for elt in node.elts:
        texts.append(ast.get_source_segment(value, elt))
        sign = 1
        if isinstance(elt, ast.UnaryOp) and isinstance(elt.op, (ast.UAdd, ast.USub)):
            sign = -1 if isinstance(elt.op, ast.USub) else 1
            elt = elt.operand
            if not (isinstance(elt, ast.Constant) and type(elt.value) in (int, float)):
                return None
        if not isinstance(elt, ast.Constant) or type(elt.value) not in (str, int, float):
            return None
        v = elt.value
        fields.append(v * sign if not isinstance(v, str) else v)
    types = TABLE_TYPES[table]
    if len(fields) != len(types):
        return None
    out = []
    for v, t, text in zip(fields, types, texts):
        if t == "int":
            if type(v) is not int or not -(2**63) <= v < 2**63:
                return None
            out.append(v)
        elif t == "float":
            if isinstance(v, str) or (isinstance(v, float) and not math.isfinite(v)):
                return None
            out.append(float(v))
        else:
            out.append(v if isinstance(v, str) else text)
    return out


def final_tables(messages):
    """Final stats/regions/age rows per the load rules; messages are dicts, copies included."""
    seen = {}
    for m in messages:
        seen.setdefault((m["topic_partition"], m["log_offset"]), m)
    by_load = defaultdict(list)
    for m in seen.values():
        if m["load_id"] is not None:
            by_load[(m["topic_partition"], m["load_id"])].append(m)
    tables = {t: defaultdict(list) for t in TABLE_TYPES}
    applied = {}
    for p in sorted({k[0] for k in by_load}, key=lambda x: (x is None, x)):
        blocked = False
        for lid in sorted(l for (pp, l) in by_load if pp == p):
            msgs = by_load[(p, lid)]
            keys = [m["msg_key"] for m in msgs]
            markers = [m for m in msgs if m["msg_key"] in ("finish", "compute")]
            rows = [m for m in msgs if m["msg_key"] in TABLE_TYPES]
            declared = max((m["row_count"] for m in markers if m["row_count"] is not None), default=None)
            complete = bool(markers) and declared is not None and len(rows) == declared
            if not complete:
                blocked = True
            ok = complete and not blocked
            applied[(p, lid)] = ok
            if not ok:
                continue
            infos = [m for m in msgs if m["msg_key"] == "info"]
            header_table = None
            for m in infos:
                try:
                    h = ast.literal_eval(m["msg_value"])
                    header_table = h.get("table") if isinstance(h, dict) else None
                except (ValueError, SyntaxError):
                    pass
            if infos and header_table in TABLE_TYPES:
                t = header_table
                tables[t][p] = [decode(m["msg_value"], t) for m in rows if m["msg_key"] == t]
                tables[t][p] = [r for r in tables[t][p] if r is not None]
            elif not infos and "compute" in keys:
                new = [decode(m["msg_value"], "stats") for m in rows if m["msg_key"] == "stats"]
                tables["stats"][p].extend(r for r in new if r is not None)
    return {t: [tuple(r) for rows in parts.values() for r in rows] for t, parts in tables.items()}, applied
