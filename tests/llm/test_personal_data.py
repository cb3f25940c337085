import random
import re
import string

from quarry.llm.personal_data import emails, find_personal_data, luhn, mod_97, personal_spans

MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def checked(number):
    """Luhn's rule digit by digit."""
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value if value < 10 else value - 9
    return total % 10 == 0


def plainly(text):
    """Spans of the plain patterns, each tried from the left."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kept = {"email": (MAIL, lambda m: True), "ip": (ADDRESS, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
            "card": (CARD, lambda m: 16 <= len(digits(m)) <= 19 and checked(digits(m))), "phone": (PHONE, lambda m: 8 <= len(digits(m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, valid) in kept.items() for m in pattern.finditer(text) if valid(m)]


def test_plain_kinds_equal_their_patterns():
    rng = random.Random(5)
    pools = ["ab@@..-_%+ é", "0123456789.. ", "4 -0123456789", "+0123456789 ().-", "a@b.c_d%1+2 -"]
    numbers = [n for n in ("".join(rng.choices(string.digits, k=16)) for _ in range(200)) if checked(n)]  # made-up card numbers
    texts = ["".join(rng.choices(rng.choice(pools), k=rng.randint(0, 60))) for _ in range(6000)]
    texts += [f"é {n[:4]} {n[4:8]}-{n[8:]} x{n}" for n in numbers] + ["a@b.c@d.e", "a@b.c_d@e.f", "@", "x@", "a@b", "0001.2.3.255", "1.2.3.4.5.6.7.8", "256.1.1.1"]
    for text in texts:
        found = [s[:3] for s in personal_spans(text) if s[0] in ("email", "ip", "card", "phone")]
        assert found == plainly(text), text


def test_checks():
    assert luhn("4539578763621486") and not luhn("4539578763621487")
    assert mod_97("GB82 WEST 1234 5698 7654 32") and not mod_97("GB82 WEST 1234 5698 7654 33")


def test_context_decides_on_doubtful_numbers():
    kinds = lambda text: [s[0] for s in personal_spans(text)]  # the numbers are made up
    assert kinds("pay to GB82 WEST 1234 5698 7654 32 today") == ["iban"]
    assert kinds("pay to GB82 WEST 1234 5698 7654 33 today") == []
    assert kinds("call (212) 555-0143 now") == ["local_phone"] and kinds("about (212) 555-0143 now") == []
    assert kinds("SSN 123-45-6789") == ["social_number"] and kinds("SSN 000-45-6789") == [] and kinds("part 123-45-6789") == []
    assert kinds("card 378282246310005") == ["short_card"] and kinds("order 378282246310005") == []


def test_whole_tables(spark):
    long = "word " * 300_000 + "a.b@example.org"
    rows = [(1, None, 7), (2, "", 7), (None, "é x@y.zz", None), (3, long, 1), (3, long, 1), (4, "1" * 200_000 + "." + "a" * 200_000 + "@", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = sorted(((r["doc_id"], [tuple(s) for s in r["spans"]]) for r in find_personal_data(df).collect()), key=str)
    mail = ("email", 1_500_000, 1_500_015, 1.0)
    assert found == sorted([(1, []), (2, []), (None, [("email", 2, 8, 1.0)]), (3, [mail]), (3, [mail]), (4, [])], key=str)
    assert find_personal_data(df.limit(0)).collect() == []
    assert list(emails("a@b.c")) == [(0, 5)]
