"""Personal data in texts made up for these tests; no number, address or key is real."""

import random
import re

from bullpen.llm.personal_data import candidate_groups, find_personal_data, fit_span_model, pattern_spans, train_span_model


def plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(d * 2 - 9 * (d > 4) for d in digits[1::2])) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_patterns_equal_plain_expressions():
    pick = random.Random(6)
    for _ in range(20_000):
        text = "".join(pick.choices("0123459@.+-( )a_é\n%", k=pick.randint(0, 40)))
        assert pattern_spans(text) == plain(text)


def sentences(n):
    pick = random.Random(2)
    digits = lambda k: "".join(pick.choices("0123456789", k=k))
    words = lambda: " ".join(pick.choices(["stone", "river", "über", "walks", "to"], k=4))
    forms = [lambda: f"ann.{digits(2)}@mail{digits(1)}.example.com", lambda: f"+1 ({digits(3)}) 555-{digits(4)}",
             lambda: ".".join(str(pick.randint(0, 255)) for _ in range(4)), lambda: digits(16),
             lambda: f'token = "{"".join(pick.choices("0123456789abcdef", k=40))}"']
    return [f"{words()} {pick.choice(forms)()} {words()}" for _ in range(n)]


def test_model_learns_the_patterns_and_goes_beyond_them():
    model = fit_span_model(sentences(400))
    unseen = sentences(500)[400:]
    alone = [{span for units, group in candidate_groups(text, []) for span in model.best(units, group)} for text in unseen]
    marked = [set(pattern_spans(text)) for text in unseen]
    assert sum(len(a & m) for a, m in zip(alone, marked, strict=True)) >= 0.95 * sum(map(len, marked))
    added = lambda text: [text[s:e] for u, g in candidate_groups(text, pattern_spans(text)) for _, s, e in model.best(u, g)]
    key = "0f1e2d3c4b5a69788796a5b4c3d2e1f00f1e2d3c"
    assert added(f'the token = "{key}" is old') == [key]
    assert added("call (212) 555-0142 today") == ["(212) 555-0142"]
    for harmless in ["on 2019-10-11 12:30:45 at", "12345678 rows", "a table 12 345 678 901 234 567 12 345", "stone river"]:
        assert added(harmless) == []


def test_table_with_odd_rows(spark):
    texts = [None, "", "a" * 300_000 + " bob@x.example.org " + "7" * 200_000, "no data", *sentences(300)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] * 2, "doc_id long, text string, spans string")
    found = find_personal_data(docs, train_span_model(docs)).collect()
    assert len(found) == 2 * len(texts)
    for row in found:
        assert sorted((s.kind, s.start, s.end) for s in row.pattern_spans) == sorted(plain(row.text) if row.doc_id > 3 else (
            [("email", 300_001, 300_018)] if row.doc_id == 2 else []))
        assert {tuple(s) for s in row.pattern_spans} <= {tuple(s) for s in row.spans}
    assert find_personal_data(docs.limit(0), train_span_model(docs.limit(0))).count() == 0
