"""The chat turns below are made up for the tests."""

import hashlib
import itertools
import random

from docflow.llm.conversations import PIECE, best_edits, conversation_report, join_paths, paths, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def legal(roles: str) -> bool:
    rest = roles.removeprefix("s")
    return not roles or (bool(rest) and rest == "ua" * (len(rest) // 2))


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Every way to edit a few turns, tried one by one. A turn is (initial, fault)."""
    best = 3 * len(turns), "D" * len(turns)

    def go(i: int, cost: int, audit: str, roles: str) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and legal(roles):
            best = min(best, (cost, audit))
        if audit[-2:] != "II":
            for role in "ua":
                go(i, cost + 2, audit + "I", roles + role)
        if i == len(turns):
            return
        initial, fault = turns[i]
        go(i + 1, cost + 3, audit + "D", roles)
        if fault not in "bd":
            go(i + 1, cost + (fault == "t"), audit + "K", roles + initial)
            for role in "ua":
                go(i + 1, cost + 2 + (fault == "t"), audit + "R", roles + role)

    go(0, 0, "", "")
    return best


def test_edits_equal_trying_all():
    rng = random.Random(1)
    cases = [list(c) for n in range(3) for c in itertools.product(itertools.product("sua?", "-t"), repeat=n)]
    cases += [[(rng.choice("suuaa?"), rng.choice("---tbd")) for _ in range(rng.randint(3, 4))] for _ in range(60)]
    for turns in cases:
        assert best_edits([paths("".join(map("".join, turns)))] if turns else []) == plain_repair(turns), turns


def test_pieces_join_to_the_same_edits():
    rng = random.Random(2)
    for _ in range(50):
        turns = ["".join((rng.choice("suuaa?"), rng.choice("---tbd"))) for _ in range(40)]
        cuts = sorted(rng.sample(range(1, 40), 3))
        pieces = [paths("".join(turns[a:b])) for a, b in zip([0, *cuts], [*cuts, 40])]
        assert best_edits(pieces) == best_edits([paths("".join(turns))])
        assert join_paths(join_paths(*pieces[:2]), pieces[2]) == join_paths(pieces[0], join_paths(*pieces[1:3]))


def plain_report(rows: list[tuple]) -> tuple:
    """The report of one conversation, whose rows are in order."""
    seen, turns, numbers = set(), [], {turn for _, turn, _, _ in rows if turn is not None}
    rows = [(turn, role or " ", " " if text is None else text) for _, turn, role, text in rows]
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
        seen.add((role, text))
        turns.append((role[0] if role[0] in "sua" else "?", fault))
    cost, audit = best_edits([paths("".join(map("".join, turns)))]) if turns else (0, "")
    left, last, rest = [], "", iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last.startswith("u") else "user"
            left.append(f"{role}:{text}")
            last = role
    faults = [fault for _, fault in turns]
    pairs = [a[0] + b[0] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest())


def made_up(rng: random.Random, conv: int | None, n: int) -> list[tuple]:
    """Turns with distinct numbers, apart from repeated rows, so that their order is known."""
    rows = []
    for turn in sorted(rng.sample(range(3 * n), n)):
        row = (conv, turn, rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]),
               rng.choice(["Yes.", "No", "", None, " \n", f"Say {turn}!", f"And {turn} \n", f"Well {turn}? "]))
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def test_reports_equal_a_plain_reading(spark):
    rng = random.Random(3)
    convs = {c: made_up(rng, c, rng.randint(1, 12)) for c in [None, -5, 2**60 + 1, *range(40)]}
    convs[7] = [(7, None, "user", "First."), *convs[7]]
    convs[100] = made_up(rng, 100, 3 * PIECE)
    convs[101] = [(101, 3, "user", "Again.")] * (2 * PIECE + 5)
    rows = [row for turns in convs.values() for row in turns]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*convs, 500, 500]], "conv_id long")
    got = conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {c: plain_report(turns) for c, turns in (convs | {500: []}).items()}
    assert len(got) == len(convs) + 1


def test_repaired_turns_alternate(spark):
    rows = [(1, 2, "assistant", "Hello."), (1, 0, "system", "Be kind."), (1, 5, "user", "Thanks"), (2, 0, "user", " ")]
    left = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("position").collect()
    assert [tuple(r) for r in left] == [(1, 1, "K", "system", "Be kind."), (1, 2, "I", "user", ""), (1, 3, "K", "assistant", "Hello.")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA + ", marks int")
    assert repair_conversations(none).count() == 0 and conversation_report(none).count() == 0
