"""Personal data against a direct search; all addresses, numbers and secrets here are made up for the test."""

import hashlib
import re

from tidewater.llm import pii


def luhn(digits):
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def direct(text):
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text or "") if ok(m[0])] for k, (p, ok) in PATTERNS.items()}


TEXTS = {i: f"the secret = {'ab12' * 5} and so on" for i in range(40, 50)} | {
    20: "\U0001F600 ann.b+c@mail.example.com_d@x.y, 10.0.0.255 300.1.1.1 1.2.3.4.5.6.7.8 0001.002.3.4 é 4111 1111 1111 1111",
         21: "+1 (988) 555-2485 or +123 4. 4328024104680480; 4111-1111-1111-1112", 22: "a@b a@b.c. @x.y a@-.-", 23: "token = \"1beb58b8af68854f0e01b4ad40\" end",
         24: "x" * 60_000 + "@a.b", 25: "1-" * 9_000 + "1", 26: ".".join("1" * 5000), 27: "call 555 0199 1234 now", 28: "+1 555 0199 123 4111111111111111 @ a@b.c",
         29: "a@" + ".b" * 6000, 30: "0.0.0.0256 9.9.9.99 1.2.3.256 1.2.3.30", 31: "password=da3fe1beadc3e135f8 ed"}


def test_strict_kinds_match_a_direct_search(documents, odd_texts):
    texts = odd_texts | TEXTS
    got = {r.doc_id: r for r in pii.find_personal_data(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        spans = direct(text)
        written = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        assert [got[i][f"n_{k}"] for k in spans] == [len(s) for s in spans.values()], (i, got[i].spans[:200])
        assert got[i].base_sha256 == hashlib.sha256(written.encode()).hexdigest(), i
        assert got[i].spans.startswith(written)
    assert "secret:0:" in got[23].spans and "secret:0:" in got[31].spans


def test_long_names_and_values_of_credentials_are_masked_whole(documents):
    texts = TEXTS | {60: "aws_secret_access_key=" + "Ab3/" * 10 + " end", 61: "token=" + "a1b2" * 100 + " end",
                     62: "a_" * 100_000 + " = " + "b" * 5, 63: "a=" * 50_000}
    got = {r.doc_id: r.text for r in pii.mask_personal_data(documents(texts)).collect()}
    assert got[60] == got[61] == "<secret> end"
    assert got[62] == texts[62] and got[63] == texts[63]


def test_masked_texts_hold_no_personal_data(documents, odd_texts):
    texts = odd_texts | TEXTS
    docs = documents(texts)
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    got = {r.doc_id: r for r in masked.collect()}
    for i, text in texts.items():
        spans = sorted((a, b, k) for k, found in direct(text).items() for a, b in found)
        if not spans and i < 40 and i not in (23, 27, 31):
            assert got[i].text == text
        assert not any(direct(got[i].text).values()), i
        assert got[i].n_chars == (None if text is None else len(got[i].text))
    assert got[31].text == "<secret> ed"
    assert pii.mask_personal_data(documents({})).count() == 0
