"""Plain-Python statement of the notebook rules, used as an independent check.

Each function reads one document with the standard json module and applies the
rules line by line.  It is slow and single-threaded on purpose: tests run it on
small tables and compare its answers with the Spark jobs.
"""

from __future__ import annotations

import json
import re

NB_NAME = re.compile(r"(?:^|/)nb_([0-9]+)\.ipynb$")
REPO_NAME = re.compile(r"(?:^|/)repo_([0-9]+)\.json$")
IDENT = r"[A-Za-z_][A-Za-z0-9_]*"
ASCII_WS = "[ \t\n\r\f\v]"
IMPORT_FORM = re.compile(rf"^{ASCII_WS}*import{ASCII_WS}+(.+)")
FROM_FORM = re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+({IDENT})[A-Za-z0-9_.]*{ASCII_WS}+import\b")
LEAD_IDENT = re.compile(rf"^{ASCII_WS}*({IDENT})")
FUNC = re.compile(r"^\s*(?:async\s+)?def\s+(\w+)")
CLASS = re.compile(r"^\s*class\s+(\w+)")
MONTH = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[Tt]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})[Zz]$")


def nb_id(path):
    m = NB_NAME.search(path)
    return int(m.group(1)) if m else None


def repo_id(path):
    m = REPO_NAME.search(path)
    return int(m.group(1)) if m else None


def load(content):
    """(ok, value) for a whole JSON document; NaN allowed, trailing text rejected."""
    try:
        return True, json.loads(content)
    except (ValueError, RecursionError):
        return False, None


def value_lines(value):
    if isinstance(value, str):
        return value.splitlines()
    if isinstance(value, list):
        return [x for x in value if isinstance(x, str)]
    return []


def cells(content):
    """[(cell_pos, cell_type, lines, raw_cell)] for the object cells of a notebook."""
    ok, doc = load(content)
    if not ok or not isinstance(doc, dict) or not isinstance(doc.get("cells"), list):
        return []
    out = []
    for pos, cell in enumerate(doc["cells"]):
        if not isinstance(cell, dict):
            continue
        ctype = cell.get("cell_type") if isinstance(cell.get("cell_type"), str) else None
        if "source" in cell:
            lines = value_lines(cell["source"])
        elif "input" in cell:
            lines = value_lines(cell["input"])
        else:
            lines = []
        out.append((pos, ctype, lines, cell))
    return out


def code_cells(content):
    return [(pos, lines) for pos, ctype, lines, _ in cells(content) if ctype == "code"]


def line_libraries(line):
    names = []
    for piece in line.split("#", 1)[0].split(";"):
        m = IMPORT_FORM.match(piece)
        if m:
            for part in m.group(1).split(","):
                n = LEAD_IDENT.match(part)
                if n:
                    names.append(n.group(1))
            continue
        m = FROM_FORM.match(piece)
        if m:
            names.append(m.group(1))
    return names


def libraries(content):
    found = set()
    for _, lines in code_cells(content):
        for line in lines:
            found.update(line_libraries(line))
    return sorted(found)


def toggles(line):
    return line.count('"""') + line.count("'''")


def comment_flags(lines):
    odd, out = 0, []
    for line in lines:
        s = line.lstrip()
        in_block = odd == 1
        out.append((in_block, in_block or s.startswith('"""') or s.startswith("'''") or s.startswith("#")))
        odd = (odd + toggles(line)) % 2
    return out


def metrics(content, rules="default"):
    f = c = k = n = 0
    cells_ = code_cells(content)
    for _, lines in cells_:
        n += len(lines)
        if rules == "default":
            f += sum(1 for x in lines if FUNC.match(x))
            c += sum(1 for x in lines if CLASS.match(x))
            k += sum(1 for _, is_c in comment_flags(lines) if is_c)
        else:
            open_ = False
            for x in lines:
                s = x.lstrip()
                parts = s.split()
                if len(parts) >= 2:
                    if s.startswith("def"):
                        f += 1
                    elif s.startswith("class"):
                        c += 1
                if open_:
                    k += 1
                if s.startswith('"""') or s.startswith("'''"):
                    if not open_:
                        k += 1
                    open_ = not open_
                elif s.startswith("#"):
                    k += 1
    extra = len(cells_) if rules == "compat" else 0
    return f, c, k, n + extra - k


def repo_month(content):
    ok, doc = load(content)
    if not ok or not isinstance(doc, dict):
        return None
    v = doc.get("updated_at")
    if not isinstance(v, str):
        return None
    m = MONTH.match(v)
    if not m:
        return None
    import datetime
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    try:
        datetime.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None
    return f"{y:04d}-{mo:02d}"


def notebook_kind(content):
    if len(content) == 0:
        return "empty"
    ok, doc = load(content)
    if not ok:
        return "invalid_json"
    if not isinstance(doc, dict):
        return "not_object"
    if isinstance(doc.get("cells"), list):
        return "cells"
    if "worksheets" in doc:
        return "worksheets"
    return "no_cells"


ALIASED = re.compile(rf"^{ASCII_WS}*({IDENT})(?:\.{IDENT})*{ASCII_WS}+as{ASCII_WS}+({IDENT}){ASCII_WS}*$")
FROM_TAIL = re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+{IDENT}[A-Za-z0-9_.]*{ASCII_WS}+import\b(.*)")
FROM_PART = re.compile(rf"^{ASCII_WS}*({IDENT}|\*)")
STYLES = [
    ("relative", re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+\.")),
    ("future", re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+__future__{ASCII_WS}+import\b")),
    ("from_star", re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+\S+{ASCII_WS}+import{ASCII_WS}+\*")),
    ("from", re.compile(rf"^{ASCII_WS}*from{ASCII_WS}+\S+{ASCII_WS}+import\b")),
    ("import_as", re.compile(rf"^{ASCII_WS}*import{ASCII_WS}+.*\bas\b")),
    ("import", re.compile(rf"^{ASCII_WS}*import{ASCII_WS}")),
]


def pieces(line):
    return line.split("#", 1)[0].split(";")


def piece_aliases(piece):
    m = IMPORT_FORM.match(piece)
    if not m:
        return []
    out = []
    for part in m.group(1).split(","):
        a = ALIASED.match(part)
        if a:
            out.append((a.group(1), a.group(2)))
    return out


def piece_from_names(piece):
    m = FROM_FORM.match(piece)
    if not m:
        return []
    tail = FROM_TAIL.match(piece).group(1).replace("(", "").replace(")", "")
    out = []
    for part in tail.split(","):
        n = FROM_PART.match(part)
        if n:
            out.append((m.group(1), n.group(1)))
    return out


def piece_style(piece):
    for name, pattern in STYLES:
        if pattern.match(piece):
            return name
    return None


def kernel(content):
    ok, doc = load(content)
    if not ok or not isinstance(doc, dict):
        return False, None
    meta = doc.get("metadata")
    spec = meta.get("kernelspec") if isinstance(meta, dict) else None
    name = spec.get("name") if isinstance(spec, dict) else None
    return True, name if isinstance(name, str) else None


def undated_reason(content):
    if content is None:
        return "no_file"
    ok, doc = load(content)
    if not ok or not isinstance(doc, dict):
        return "unreadable"
    if doc.get("updated_at") is None:
        return "no_field"
    return None if repo_month(content) else "bad_format"


def head_tokens(cell):
    """Tokens of the legacy head tokenizer for one parsed cell object."""
    key = "source" if "source" in cell else "input" if "input" in cell else None
    if key is None:
        return []
    value = cell[key]
    if isinstance(value, list):
        if not value or not isinstance(value[0], str):
            return []
        return value[0].split("#")[0].split("as")[0].split(" ")
    if isinstance(value, str):
        return value.split("  ") if key == "source" else value.split(" ")
    return []
