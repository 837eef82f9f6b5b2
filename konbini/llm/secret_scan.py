"""Find credentials in texts with one automaton for all rules."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from konbini.llm.byte_automaton import Automaton, compile_rules


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    ``pattern`` matches from its leftmost start to its longest end, and
    matches of one kind don't overlap. A match is reported if at least
    ``tail`` bytes follow from the one that first completed the pattern;
    shorter matches are passed over whole.
    """

    kind: str
    pattern: str
    tail: int = 1
    ignore_case: bool = False


#: Assigned passwords and keys, cloud access keys, hexadecimal keys, code-host tokens, chat tokens and private keys.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        tail=6,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", tail=16),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", tail=36),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", tail=20),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64(), "rule": pa.int32(), "kind": pa.string()})


class SecretScanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[SecretRule, ...]):
        patterns = [(r.pattern, r.ignore_case) for r in rules]
        self.rules = rules
        self.together = compile_rules(patterns)
        self.alone = [compile_rules([p]) for p in patterns]
        self.forwards = [compile_rules([p], anywhere=False) for p in patterns]
        self.backwards = [compile_rules([p], anywhere=False, backwards=True) for p in patterns]

    def byte_spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` of the secrets in ``data``, by start."""
        moves, accepting, endings = self.together.moves, self.together.accepting, self.together.rules
        state, searched, found = self.together.start, [0] * len(self.rules), []
        resumed: dict[int, tuple[int, int]] = {}  # the state and place of rules that are followed by themselves
        for at, code in enumerate(data.translate(self.together.classes)):
            state = moves[state + code]
            if state >= accepting:
                for rule in endings[state]:
                    if at < searched[rule]:
                        continue
                    if rule in resumed:
                        resumed[rule] = (_moved(self.alone[rule], *resumed[rule], data, at + 1), at + 1)
                        if resumed[rule][0] < self.alone[rule].accepting:
                            continue
                    length = _longest(self.backwards[rule], data[searched[rule] : at + 1][::-1])
                    if not length:
                        # It began inside the match before. Until the next one the rule is followed from that match's end,
                        # so that a long text isn't searched backwards again and again.
                        resumed[rule] = (_moved(self.alone[rule], self.alone[rule].start, searched[rule], data, at + 1), at + 1)
                        continue
                    resumed.pop(rule, None)
                    start = at + 1 - length
                    end = start + _longest(self.forwards[rule], data, start)
                    searched[rule] = end
                    if end - at >= self.rules[rule].tail:
                        found.append((start, end, rule))
        return sorted(found, key=lambda span: (span[0], span[2]))

    def spans(self, data: bytes | None) -> list[dict]:
        """The secrets in a UTF-8 text, in code points."""
        out, byte, point = [], 0, 0
        for start, end, rule in self.byte_spans(data or b""):
            point += len(data[byte:start].decode("utf-8", "ignore"))
            byte = start
            length = len(data[start:end].decode("utf-8", "ignore"))
            out.append({"start": point, "end": point + length, "rule": rule, "kind": self.rules[rule].kind})
        return out


def _moved(automaton: Automaton, state: int, start: int, data: bytes, end: int) -> int:
    """The state that ``data[start:end]`` leads to from ``state``."""
    for byte in data[start:end]:
        state = automaton.moves[state + automaton.classes[byte]]
    return state


def _longest(automaton: Automaton, data: bytes, start: int = 0) -> int:
    """The length of the longest match that begins at ``start``; 0 if none does."""
    state, length = automaton.start, 0
    dead = None
    for at in range(start, len(data)):
        before, state = state, automaton.moves[state + automaton.classes[data[at]]]
        if state >= automaton.accepting:
            length = at + 1 - start
        elif state == before:
            # A state that only leads to itself can't accept any more.
            if dead is None:
                width = max(automaton.classes) + 1
                dead = {s for s in range(0, len(automaton.moves), width) if set(automaton.moves[s : s + width]) == {s}}
            if state in dead:
                break
    return length


@lru_cache(maxsize=4)
def secret_scanner(rules: tuple[SecretRule, ...] = SECRET_RULES) -> SecretScanner:
    """The scanner for ``rules``, compiled once in each process."""
    return SecretScanner(rules)


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = SECRET_RULES) -> Column:
    """An array of ``(start, end, rule, kind)`` for the secrets in a text column.

    Offsets are code points, the end exclusive; ``rule`` is the number of the
    rule. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<start:bigint,end:bigint,rule:int,kind:string>>")
    def scan(texts: pa.Array) -> pa.Array:
        scanner = secret_scanner(rules)
        return pa.array([scanner.spans(t.as_py()) for t in texts], pa.list_(_SPAN))

    return scan(F.encode(text, "UTF-8"))


def redacted(text: Column, mask: str = "[SECRET]", rules: tuple[SecretRule, ...] = SECRET_RULES) -> Column:
    """The text with every secret replaced by ``mask``; overlapping secrets by one mask. Null stays null."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        scanner, hidden = secret_scanner(rules), mask.encode()
        return pa.array([_masked(t.as_py(), scanner, hidden) for t in texts], pa.string())

    return clean(F.encode(text, "UTF-8"))


def _masked(data: bytes | None, scanner: SecretScanner, mask: bytes) -> str | None:
    if data is None:
        return None
    parts, kept = [], 0
    for start, end, _ in scanner.byte_spans(data):
        if start >= kept:
            parts += [data[kept:start], mask]
        kept = max(kept, end)
    return b"".join([*parts, data[kept:]]).decode()
