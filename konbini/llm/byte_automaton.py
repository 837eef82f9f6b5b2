"""Regular expressions compiled into one deterministic byte automaton.

A pattern becomes a set of positions with a follow relation, subset
construction turns the positions of all patterns together into a
deterministic automaton, and partition refinement minimises it. The result is
a flat transition list over byte classes.

Patterns may use literals, ``.``, classes, groups, ``|``, ``?``, ``*``, ``+``,
``{m}``, ``{m,}``, ``{m,n}`` and ``\\xHH``, over ASCII. A pattern must not
match the empty text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

_ANY = frozenset(range(256)) - {0x0A}
_MANY = None


class _Parser:
    """Reads a pattern into nested ``(kind, ...)`` tuples."""

    def __init__(self, pattern: str, ignore_case: bool):
        self.text, self.at, self.ignore_case = pattern, 0, ignore_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("either", options)

    def sequence(self):
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.atom()))
        return ("sequence", parts)

    def atom(self):
        c = self.take()
        if c == "(":
            if self.text.startswith("?:", self.at):
                self.at += 2
            inner = self.either()
            if self.peek() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            self.take()
            return inner
        if c == "[":
            return ("bytes", self.members())
        if c == ".":
            return ("bytes", _ANY)
        return ("bytes", self.cased({self.escaped() if c == "\\" else ord(c)}))

    def escaped(self) -> int:
        c = self.take()
        if c == "x":
            self.at += 2
            return int(self.text[self.at - 2 : self.at], 16)
        if c.isalnum():
            raise ValueError(f"unsupported escape \\{c} in {self.text!r}")
        return ord(c)

    def members(self) -> frozenset[int]:
        negated = self.peek() == "^"
        self.at += negated
        found: set[int] = set()
        while self.peek() != "]" or not found:
            low = self.member()
            if self.peek() == "-" and self.text[self.at + 1 : self.at + 2] != "]":
                self.take()
                found |= set(range(low, self.member() + 1))
            else:
                found.add(low)
        self.take()
        return frozenset(range(256)) - self.cased(found) if negated else self.cased(found)

    def member(self) -> int:
        c = self.take()
        return self.escaped() if c == "\\" else ord(c)

    def cased(self, codes: set[int]) -> frozenset[int]:
        if self.ignore_case:
            codes = {ord(f(chr(c))) if c < 128 else c for c in codes for f in (str.lower, str.upper)}
        return frozenset(codes)

    def repeated(self, atom):
        while self.peek() in ("?", "*", "+", "{") and self.peek():
            c = self.take()
            if c == "{":
                low, comma, high = self.text[self.at : self.text.index("}", self.at)].partition(",")
                self.at = self.text.index("}", self.at) + 1
                least, most = int(low), int(high) if high else (_MANY if comma else int(low))
            else:
                least, most = {"?": (0, 1), "*": (0, _MANY), "+": (1, _MANY)}[c]
            atom = ("repeat", atom, least, most)
        return atom


@dataclass
class _Positions:
    """Where bytes of the patterns can stand, and what can follow what."""

    allowed: list[frozenset[int]] = field(default_factory=list)
    follow: list[set[int]] = field(default_factory=list)

    def add(self, node) -> tuple[bool, set[int], set[int]]:
        """Adds a parsed node; whether it can be empty, its first and its last positions."""
        kind = node[0]
        if kind == "bytes":
            self.allowed.append(node[1])
            self.follow.append(set())
            here = {len(self.allowed) - 1}
            return False, here, here
        if kind == "either":
            found = [self.add(x) for x in node[1]]
            return any(f[0] for f in found), set().union(*(f[1] for f in found)), set().union(*(f[2] for f in found))
        if kind == "sequence":
            return self.joined([self.add(x) for x in node[1]])
        _, inner, least, most = node
        copies = [self.add(inner) for _ in range(max(1, least if most is _MANY else most))]
        if most is _MANY:
            for last in copies[-1][2]:
                self.follow[last] |= copies[-1][1]
        return self.joined([(c[0] or i >= least, c[1], c[2]) for i, c in enumerate(copies)])

    def joined(self, parts) -> tuple[bool, set[int], set[int]]:
        empty, first, last = True, set(), set()
        for part_empty, part_first, part_last in parts:
            for position in last:
                self.follow[position] |= part_first
            first |= part_first if empty else set()
            last = part_last | (last if part_empty else set())
            empty = empty and part_empty
        return empty, first, last


@dataclass(frozen=True)
class Automaton:
    """``next = moves[state + classes[byte]]``; states from ``accepting`` on end a match of ``rules[state]``."""

    classes: bytes
    moves: list[int]
    accepting: int
    rules: dict[int, tuple[int, ...]]
    start: int


def compile_rules(patterns: list[tuple[str, bool]], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``(pattern, ignore case)``.

    With ``anywhere`` a match may begin at every byte, else only at the
    first. ``backwards`` compiles the reversed patterns.
    """
    positions, begin, ends = _Positions(), set(), {}
    for rule, (pattern, ignore_case) in enumerate(patterns):
        parser = _Parser(pattern, ignore_case)
        tree = parser.either()
        if parser.at != len(pattern):
            raise ValueError(f"unbalanced group in {pattern!r}")
        empty, first, last = positions.add(tree)
        if empty:
            raise ValueError(f"{pattern!r} matches the empty text")
        begin |= last if backwards else first
        ends |= dict.fromkeys(first if backwards else last, rule)
    follow = positions.follow
    if backwards:
        follow = [set() for _ in positions.follow]
        for before, after in enumerate(positions.follow):
            for position in after:
                follow[position].add(before)

    # Bytes that every position treats alike share a class.
    alike: dict[tuple[int, ...], int] = {}
    classes = bytes(
        alike.setdefault(tuple(p for p, ok in enumerate(positions.allowed) if b in ok), len(alike)) for b in range(256)
    )
    fits = [frozenset(members) for members in alike]

    initial = frozenset({-1})  # -1: nothing read yet
    number, todo, table = {initial: 0}, [initial], []
    for state in todo:
        reach = set(begin) if anywhere or -1 in state else set()
        for position in state - {-1}:
            reach |= follow[position]
        row = []
        for fit in fits:
            after = frozenset(reach & fit)
            if after not in number:
                number[after] = len(todo)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    return _minimal(classes, table, [tuple(sorted({ends[p] for p in state if p in ends})) for state in todo])


def _minimal(classes: bytes, table: list[list[int]], accepts: list[tuple[int, ...]]) -> Automaton:
    """States that no text can tell apart merged; those that accept numbered last."""
    names = {a: i for i, a in enumerate(sorted(set(accepts)))}
    group, count = [names[a] for a in accepts], len(names)
    while True:
        seen: dict[tuple, int] = {}
        refined = [seen.setdefault((group[s], *(group[t] for t in row)), len(seen)) for s, row in enumerate(table)]
        group = refined
        if len(seen) == count:
            break
        count = len(seen)
    first = {g: s for s, g in reversed(list(enumerate(group)))}
    order = sorted(first, key=lambda g: (bool(accepts[first[g]]), g))
    width = len(table[0])
    place = {g: i * width for i, g in enumerate(order)}
    moves = [place[group[t]] for g in order for t in table[first[g]]]
    rules = {place[g]: accepts[first[g]] for g in order if accepts[first[g]]}
    return Automaton(classes, moves, min(rules), rules, place[group[0]])
