"""Personal data: plain patterns on random text, checksums, context words.

All addresses and numbers are made up for the tests."""

import random
import re

from scenery.llm.personal import find_personal_data, find_spans, luhn, mod97

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            d = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(d) <= 19 and luhn(d) or kind == "phone" and 9 <= len(d) <= 15):
                out.append((kind, *m.span()))
    return out


def test_equals_plain_patterns():
    rng = random.Random(1)
    pieces = ["a@b.c", "@", ".", "+", "1", "23", " ", "-", "é", "x.y", "4111 1111 1111 1111", "192.168.0.", "\n", "(", "+49 (30) 1234567", "00000", "256"]
    for _ in range(6000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        assert [s[:3] for s in find_spans(text) if s[0] in PLAIN] == plain(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert [s[0] for s in find_spans("pay to DE89 3704 0044 0532 0130 00 now")] == ["iban"]
    assert find_spans("order 123-45-6789") == [] and [s[0] for s in find_spans("his SSN 123-45-6789")] == ["ssn"]
    assert find_spans("mail: éa@b.cd")[0][:3] == ("email", 7, 13)
    assert find_spans("call +49 30 1234567")[0][3] > find_spans("xyzw +49 30 1234567")[0][3]


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a." * 200_000 + "@", "1.1." * 100_000, "+1" * 100_000, "A1" * 200_000, "1 " * 200_000):
        find_spans(text)


def test_table(documents):
    rows = [(1, None), (2, ""), (3, "a@b.co"), (3, "a@b.co"), (None, "1.2.3.4")]
    got = sorted((str(r.doc_id), [(s.kind, s.start, s.end) for s in r.spans]) for r in find_personal_data(documents(rows)).collect())
    assert got == [("1", []), ("2", []), ("3", [("email", 0, 6)]), ("3", [("email", 0, 6)]), ("None", [("ip", 0, 7)])]
    assert find_personal_data(documents([])).count() == 0


def test_long_address_part(documents):
    rows = [(1, "0" * 5000 + ".1.1.1 and 1." + "9" * 5000 + ".1.1"), (2, "at 10.0.0.1")]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind == "ip"] for r in find_personal_data(documents(rows)).collect()}
    assert got == {1: [("ip", 0, 5006)], 2: [("ip", 3, 11)]}
