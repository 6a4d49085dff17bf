"""Strict JSON of any depth and number size, its canonical text, and checks of tool arguments."""

from __future__ import annotations

import json
import re
import sys
from json.decoder import JSONArray, JSONDecoder, JSONObject
from json.scanner import py_make_scanner

_NUMBER = re.compile(r"(-?)(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?")


class Number:
    """A number of any size as its sign, its digits without zeros at either end, and their power of ten."""

    def __init__(self, text: str) -> None:
        sign, whole, fraction, power = _NUMBER.fullmatch(text).groups("")
        digits = (whole + fraction).lstrip("0")
        self.digits = digits.rstrip("0")
        # Powers of more than 15 digits differ in no way that matters.
        self.power = int((power or "0")[:16]) - len(fraction) + len(digits) - len(self.digits) if digits else 0
        self.sign = sign if digits else ""

    @property
    def whole(self) -> bool:
        return self.power >= 0

    def __str__(self) -> str:
        if 0 <= self.power <= 20:
            return self.sign + (self.digits or "0") + "0" * self.power
        return f"{self.sign}{self.digits}e{self.power}"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_FAST = JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)
#: Python's own functions nest as deep as the recursion limit allows; the faster ones do not.
_DEEP = JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)
_DEEP.parse_object, _DEEP.parse_array = JSONObject, JSONArray
_DEEP.scan_once = py_make_scanner(_DEEP)


def parse(text: str) -> object:
    """The value of a JSON text, with numbers as Number; ValueError if it isn't strict JSON."""
    try:
        return _FAST.decode(text)
    except RecursionError:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * len(text) + 1000))
        return _DEEP.decode(text)


def canonical(value: object) -> str:
    """ASCII JSON with sorted names and no spaces; equal values give equal text."""
    parts: list[str] = []
    left = [value]
    while left:
        item = left.pop()
        if isinstance(item, tuple):  # text that is ready
            parts.append(item[0])
        elif isinstance(item, dict):
            left.append(("}",))
            for i, name in enumerate(sorted(item, reverse=True), 1):
                left += [item[name], (("," if i < len(item) else "") + json.dumps(name) + ":",)]
            left.append(("{",))
        elif isinstance(item, list):
            left.append(("]",))
            for i, entry in enumerate(reversed(item), 1):
                left += [entry, ("," if i < len(item) else "",)]
            left.append(("[",))
        else:
            parts.append(str(item) if isinstance(item, Number) else json.dumps(item))
    return "".join(parts)


def _fits(value: object, kind: str) -> bool:
    if kind in ("number", "integer"):
        return isinstance(value, Number) and (kind == "number" or value.whole)
    return isinstance(value, {"string": str, "boolean": bool, "array": list, "object": dict}.get(kind, ()))


def argument_problem(arguments: object, parameters: list[dict]) -> str | None:
    """The first fault of a call's arguments, given the tool's parameters (name, type, required); null is of no type."""
    if not isinstance(arguments, dict):
        return "bad_json"
    kinds = {p["name"]: p["type"] for p in parameters}
    if any(p["required"] and p["name"] not in arguments for p in parameters):
        return "missing_argument"
    if not arguments.keys() <= kinds.keys():
        return "unknown_argument"
    return None if all(_fits(value, kinds[name]) for name, value in arguments.items()) else "wrong_type"
