import hashlib
import random
import re
from functools import cache
from itertools import pairwise

from changelake.llm import conversations
from changelake.llm.conversations import repair_conversations

WHITE = " \t\n\x0b\x0c\r"
SCHEMA = "conv_id long, turn long, role string, text string, deleted boolean, conv string"


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(WHITE)
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """(cost, audit, repaired lines) by trying every edit of every row and an insertion anywhere."""
    @cache
    def rest(k, initials, inserted):
        """Best from row k on, after turns with these initials (the last two tell all)."""
        options = []
        if k == len(rows):
            options += [(0, "", ())] * bool(re.fullmatch("(s?(ua)+)?", initials))
        else:
            _, role, text = rows[k]
            options.append(add(2, "D", (), rest(k + 1, initials, 0)))
            if found[k] not in ("blank", "duplicate"):
                extra = 5 * (found[k] == "truncated")
                for cost, edit, new in [(0, "K", role), (1, "R", "user"), (1, "R", "assistant")]:
                    options.append(add(cost + extra, edit, (f"{new}:{text}",), after(k + 1, initials + (new[:1] or "?"), 0)))
        if inserted < 2:
            for new in ("user", "assistant"):
                options.append(add(5, "I", (f"{new}:",), after(k, initials + new[0], inserted + 1)))
        return min(o for o in options if o) if any(options) else None

    def after(k, initials, inserted):
        # only beginnings of a well-formed conversation can go on; pairs in the middle change nothing
        if not re.fullmatch("s?(ua)*u?", initials):
            return None
        return rest(k, re.sub("(ua)+(?=ua)", "", initials), inserted)

    def add(cost, edit, lines, more):
        return more and (cost + more[0], edit + more[1], lines + more[2])

    return rest(0, "", 0)


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found = faults(rows)
    turns = {r[0] for r in rows if r[0] is not None}
    cost, audit, lines = cheapest(tuple(rows), tuple(found))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, table):
    """``table`` maps conversation ids to (turn, role, text, deleted) rows."""
    rows = [(c, *r, "clash") for c, turns in table.items() for r in turns]
    random.Random(1).shuffle(rows)
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA), deleted_col="deleted").collect()
    assert len(found) == len(table)
    for r in found:
        assert tuple(r[1:]) == expected([(t, role or "", text or "") for t, role, text, gone in table[r.conv] if not gone]), table[r.conv]


def test_random_conversations(spark):
    # made-up turns, many of them broken on purpose
    rng = random.Random(5)
    texts = ["Fine.", "Also fine!", "And this?", "Cut o", " Padded. \n", "", " \t", None, "Ünï.", "a. b"]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, "System"]
    check(spark, {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) and f"{rng.choice(texts)}" or None, rng.random() < 0.1)
                      for _ in range(rng.randrange(1, 10))] for c in range(400)})


def test_defined_cases(spark):
    good = [(0, "system", "Be kind.", False), (1, "user", "Hello?", False), (2, "assistant", "Hello.", False)]
    check(spark, {1: good, None: good, 2: [(0, "user", "Gone.", True)], 3: [(5, "user", "x" * 300_000 + ".", False), (7, "assistant", "Yes.", False)],
                  4: good + good})
    one, = repair_conversations(spark.createDataFrame([(1, *r, "") for r in good], SCHEMA)).collect()
    assert (one.cost, one.audit) == (0, "KKK")
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_giant_conversation_spills_its_steps(monkeypatch):
    monkeypatch.setattr(conversations, "STEPS_IN_MEMORY", 7)
    repair, rng, rows = conversations.Repair(conversations.Steps()), random.Random(2), []
    for k in range(200):
        rows.append((k, rng.choice(["user", "assistant"]), f"Turn {k}."))
        repair.add(*rows[-1], conversations.FINE)
    assert repair.result() == expected(rows)
