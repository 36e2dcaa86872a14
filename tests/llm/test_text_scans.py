"""Benchmark passages, secrets, pseudonyms and toxicity in texts."""

from __future__ import annotations

import base64
import functools
import ipaddress
import json
import random
import re

import numpy as np
import pytest

from ridepulse.llm import contamination, letters, pseudonyms, secret_scan, toxicity


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_passages(text: str | None, items: list[tuple], window: int) -> tuple[int, int, set]:
    own, hit, found = words(text), set(), set()
    for item, content in items:
        run = words(content)
        size = min(window, len(run))
        for i in range(len(run) - size + 1 if run else 0):
            for j in range(len(own) - size + 1):
                if own[j : j + size] == run[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), found


@pytest.mark.parametrize(("most_words", "part_words"), [(100_000, 10_000), (20, 25)])
def test_passages_match_comparing_every_window(spark, odd_documents, monkeypatch, most_words, part_words):
    monkeypatch.setattr(contamination, "AUTOMATON_WORDS", most_words)  # small: several automata, in several passes
    monkeypatch.setattr(contamination, "PART_WORDS", part_words)
    monkeypatch.setattr(contamination, "AUTOMATA_AT_ONCE", 3)
    texts = [r.text for r in odd_documents.collect()]
    items = [(1, texts[0][20:120]), (2, "EE, f; G!"), (3, None), (4, "..."), (5, texts[5]), (5, texts[5]), (6, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for r in contamination.find_passages(odd_documents, benchmark).collect():
        hit = sum(s.end - s.begin for s in r.passages.spans)
        assert (r.passages.n_words, hit, set(r.passages["items"])) == plain_passages(r.text, items, 10)


def test_passages_are_cut_and_clean_texts_kept(spark):
    item = "What is the seventh planet from the sun in our own system"
    rows = [(1, f"Before. {item}? After!"), (2, "Nothing  of\tit."), (3, item), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in contamination.remove_passages(docs, benchmark).collect()}
    assert kept == {1: "Before. ? After!", 2: "Nothing  of\tit.", 4: None, 5: ""}
    assert contamination.remove_passages(docs, benchmark.where("false")).count() == 5


def der(tag: int, data: bytes) -> bytes:
    size = bytes([len(data)]) if len(data) < 128 else b"\x82" + len(data).to_bytes(2, "big")
    return bytes([tag]) + size + data


def test_secrets_are_confirmed_by_their_structure():
    # All keys and tokens here are made up for the test.
    rng = random.Random(1)
    key = der(0x30, b"".join(der(2, rng.randbytes(n)) for n in (1, 64, 3, 64, 32, 32)))
    ssh = b"".join(len(f).to_bytes(4, "big") + f for f in (b"ssh-ed25519", rng.randbytes(32)))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    lines = base64.encodebytes(key).decode().replace("\n", "")
    block = "\n".join(lines[i : i + 64] for i in range(0, len(lines), 64))

    def kinds(text):
        return [k for *_, k in secret_scan.secrets_in(text)]

    assert kinds(f"-----BEGIN KEY-----\n{block}\n-----END KEY-----") == ["der_key"]
    assert kinds(f"x {key.hex().upper()} y") == ["der_key"]
    assert kinds(f"ssh-ed25519 {base64.b64encode(ssh).decode()} me") == ["ssh_key"]
    assert kinds(f"bearer {header}.e30abc.c2lnbmF0dXJl") == ["signed_token"]
    assert kinds("eyJub3QiOiJhIHRva2VuIn0.e30abc.c2ln " + base64.b64encode(rng.randbytes(60)).decode()) == []
    assert secret_scan.secrets_in("My PassWord = 'abc' api_key:abcdef AKIA" + "Z" * 16 + " " + "0f" * 12) == [
        (20, 34, "assign"), (35, 55, "access"), (56, 80, "hex"),
    ]


@pytest.mark.parametrize("width", [20, 48, 64, 76, 100, 5000])
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\\n", "\\r\\n", "\n    "])
def test_wrapped_keys_are_found_whole(width, line_break):
    # All keys here are made up for the test.
    rng = random.Random(2)

    def fields(*parts):
        return b"".join(len(p).to_bytes(4, "big") + p for p in parts)

    inner = der(0x30, b"".join(der(2, rng.randbytes(n)) for n in (1, 256, 3, 256, 128, 128)))
    algorithm = der(0x30, der(6, rng.randbytes(9)) + der(5, b""))
    keys = {
        der(0x30, der(2, b"\0") + algorithm + der(4, inner)): "der_key",
        der(0x30, der(2, b"\1") + der(4, rng.randbytes(32))): "der_key",
        b"openssh-key-v1\0" + fields(b"none", b"none", b"") + b"\0\0\0\1" + fields(rng.randbytes(51), rng.randbytes(136)): "ssh_key",
        fields(b"ssh-rsa", b"\1\0\1", rng.randbytes(257)): "ssh_key",
    }
    for key, kind in keys.items():
        line = base64.b64encode(key).decode()
        block = line_break.join(line[i : i + width] for i in range(0, len(line), width))
        for before, after in (("-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"), ("my\nkey", "and\nmore")):
            text = f'{{"private_key": "{before}{line_break}{block}{line_break}{after}"}}'
            start = text.index(block)
            assert secret_scan.secrets_in(text) == [(start, start + len(block), kind)]


def test_secrets_are_hidden(spark):
    rows = [(1, "a password=hunter22 b"), (2, None), (3, "clean")]  # made up for the test
    found = secret_scan.hide_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in found] == ["a [secret] b", None, "clean"]


@pytest.mark.parametrize("size", [1, 2, 10, 997, 5000])
def test_permutations_are_one_to_one(size):
    moved = pseudonyms.Permutation(b"key", "test", size)
    images = [moved.forward(i) for i in range(size)]
    assert sorted(images) == list(range(size)) and [moved.back(i) for i in images] == list(range(size))


def test_pseudonyms_keep_format_link_and_return(spark):
    # Personal data made up for the test.
    text = "Card 4111 1111 1111 1111, +1 (212) 555-0147, 10.0.0.7 on 2024-02-29 or 28.02.2023; Ann.b7@mail.example.com"
    rows = [(1, text), (2, "again 10.0.0.7 4111111111111112 999.1.1.1 2023-02-30"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    made = pseudonyms.pseudonymize(docs, b"key").orderBy("doc_id")
    first, second, *rest = made.collect()
    found = {s.kind: first.text[s.start : s.end] for s in first.pseudonyms}
    assert [s.kind for s in first.pseudonyms] == ["card", "phone", "address", "date", "date", "mail"]
    assert re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", found["card"]) and found["mail"].endswith("@mail.example.com")
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", found["phone"])
    assert found["address"] in second.text and second.text.endswith(" 4111111111111112 999.1.1.1 2023-02-30")
    assert [r.text for r in rest] == [None, ""]
    assert [r.text for r in pseudonyms.pseudonymize(made, b"key", undo=True).orderBy("doc_id").collect()] == [r[1] for r in rows]


def test_every_phone_number_and_both_date_orders_are_replaced():
    # Personal data made up for the test.
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", undo=True)
    phones = ["+1 (017) 555-7713", "(212) 155-7713", "000-000-0000", "199-999-9999", "999-199-9999", "200-200-0000"]
    dates = [f"{month:02}/{day}/2024" for month in range(1, 13) for day in (13, 28)] + ["12/31/2024", "31/12/2024"]
    for kind, originals in (("phone", phones), ("date", dates)):
        made = [there.replace(f"on {value}.") for value in originals]
        assert all([k for *_, k in spans] == [kind] for _, spans in made)
        assert len({text for text, _ in made} | {f"on {value}." for value in originals}) == 2 * len(originals)
        assert [back.replace(text)[0] for text, _ in made] == [f"on {value}." for value in originals]
    assert int(there.replace("12/31/2024")[0][3:5]) > 12  # still month first
    assert there.replace("31/31/2024 00/13/2024") == ("31/31/2024 00/13/2024", [])


def test_a_date_has_one_pseudonym_in_all_notations():
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", undo=True)
    seen = set()
    for month in range(1, 13):
        for day in range(1, 29):
            notations = [f"2020-{month:02}-{day:02}", f"2020/{month}/{day}", f"{day:02}/{month:02}/2020", f"{day}.{month}.2020", f"{day}-{month:02}-2020"]
            notations += [f"{month:02}/{day:02}/2020", f"{month}/{day}/2020"] if day > 12 else []
            made = [there.replace(text)[0] for text in notations]
            assert [back.replace(text)[0] for text in made] == notations
            parts = [[int(n) for n in re.findall(r"\d+", text)] for text in made]
            dates = {(*p[:3],) for p in parts[:2]} | {(*p[::-1],) for p in parts[2:5]} | {(p[2], p[0], p[1]) for p in parts[5:]}
            assert len(dates) == 1
            seen |= dates
    assert len(seen) == 12 * 28


def test_more_kinds_of_personal_data_are_replaced_and_linked():
    # Personal data made up for the test.
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", undo=True)
    for kind, shape, *notations in [
        ("social", r"\d{3}-\d\d-\d{4}", "123-45-6789"),
        ("social", r"\d{3}-\d\d-\d{4}", "899-01-0001"),
        ("account", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", "GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"),
        ("foreign_phone", r"\+44 \d\d \d{4} \d{4}", "+44 20 7946 0958", "+442079460958", "+44-2079-460958"),
        ("phone", r"\d{3} \d{3} \d{4}", "555 123 4567", "(555) 123-4567", "555.123.4567"),
        ("phone", r"\+1\d{10}", "+15551234567", "+1 555 123 4567"),
        ("date", r"\d/\d/\d{4}", "3/7/1984", "03/07/1984"),
        ("long_address", r"\d{4}:[a-f]{2}\d::\d", "2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "2001:db8:0::0001"),
        ("mail", r"[A-Z][a-z]{2}@x\.com", "Ann@x.com", "ann@x.com"),
    ]:
        made = [there.replace(f"It is {text}, he said.") for text in notations]
        assert all([k for *_, k in spans] == [kind] for _, spans in made), (notations, made)
        new = [text[6:-10] for text, _ in made]
        assert re.fullmatch(shape, new[0]) and new[0] != notations[0]
        assert [back.replace(text)[0] for text, _ in made] == [f"It is {text}, he said." for text in notations]
        if kind == "long_address":
            assert len({ipaddress.ip_address(text) for text in new}) == 1
        else:
            assert len({tuple(int(n) for n in re.findall(r"\d+", t)) if kind == "date" else re.sub(r"\W", "", t).lower() for t in new}) == 1
    for text in ("000-12-3456 666-12-3456 123-00-4567", "GB83 WEST 1234 5698 7654 32", "at 12:30:45 a::b", "100 200 3000 400", "+2 or +30 40"):
        assert there.replace(text) == (text, [])


def test_long_runs_of_signs_end_soon():
    there = pseudonyms.Pseudonymizer(b"key")
    for sign in ("+2", "2 ", "a:", "GB82 ", "1-", "1.", "+44 ", "12/"):
        assert len(there.replace(sign * 20_000)[0]) == len(sign) * 20_000
    assert len(there.replace("+" + "2" * 50_000)[0]) == 50_001


@pytest.mark.parametrize("around", [
    "{} 123", "{} 12", "{}-7", "12/27 {}", "2027 {}", "10.0.0.7 {}", "2024-02-29 {} 2024-03-01", "{} 5500 0000 0000 0004", "9 {} 1 2 3",
])
def test_cards_beside_other_numbers_are_replaced(around):
    # Card numbers made up for the test.
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", undo=True)
    for i in range(200):
        body = f"4{i * 7919:014}"
        card = body + pseudonyms._check_digit(body)
        for written in (card, " ".join(re.findall("....", card))):
            text = around.format(written)
            made, spans = there.replace(text)
            assert written not in made and "card" in [kind for *_, kind in spans]
            assert back.replace(made)[0] == text


def test_long_tables_of_numbers_return():
    there, back = pseudonyms.Pseudonymizer(b"key"), pseudonyms.Pseudonymizer(b"key", undo=True)
    rng = random.Random(5)
    for digits in (1, 3, 4, 5):
        text = " ".join(str(rng.randrange(10 ** (digits - 1), 10**digits)) for _ in range(3000))
        assert back.replace(there.replace(text)[0])[0] == text


def test_disguised_words_are_restored_and_scored(spark):
    # Texts made up for the test.
    rng = random.Random(3)
    calm = "the river runs down from the hills and over the stones to a wide green valley where people walk".split()
    rude = ["idiot", "moron", "stupid"]

    def text(toxic: bool) -> str:
        own = [rng.choice(calm) for _ in range(30)]
        return " ".join([*own[:10], *([rng.choice(rude), rng.choice(rude)] if toxic else []), *own[10:]])

    labelled = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(labelled, "doc_id long, text string, toxic int")
    classifier = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic").where("doc_id < 300"))
    decoder = letters.Decoder(classifier.costs)
    for disguised in ("1d1ot", "i d i o t", "i.d.i.o.t", "idiiiiooot"):
        assert decoder.read(disguised) == ["idiot"]
    for disguised in ("stuupid", "s_t_u_p_i_d", "s.t.u.p.1.d", "StUuPid!", "st-upid,"):
        assert letters.words_of(disguised, decoder) == ["stupid"]
    scored = toxicity.with_toxicity(table, classifier).where("doc_id >= 300").collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    hidden = [(0, "the moorron walks over the hills, a s_t_u_p_i_d 1.d.1.0.t"), (1, "the river runs over the hills, a green valley")]
    scores = [r.toxicity for r in toxicity.with_toxicity(spark.createDataFrame(hidden, "doc_id long, text string"), classifier).collect()]
    assert scores[0] > 0.5 > scores[1]
    new = [(0, "you are a m0r0n and an i d i o t on the hills"), (1, "the green hills"), (2, ""), (3, None)]
    scores = [r.toxicity for r in toxicity.with_toxicity(spark.createDataFrame(new, "doc_id long, text string"), classifier).collect()]
    assert scores[0] > 0.5 > max(scores[1:]) and scores[2] == scores[3]


def test_every_kind_of_disguise_is_read(spark):
    # Rude words and their disguises made up for the test.
    text = "the stupid idiot said shit and the ass said fuck to a slur of mine. " * 3
    decoder = letters.Decoder(letters.letter_model(spark.createDataFrame([(text,)], "text string")))
    for disguised, word in {
        "@$$": "ass", "455": "ass", "4$$,": "ass", "$#!7": "shit", "st*pid": "stupid", "f*ck": "fuck", "f**k!": "fuck", "s*t*u*p*i*d": "stupid",
    }.items():
        assert letters.words_of(disguised, decoder) == [word], disguised
    for disguised, word in {
        "a s s": "ass", "s l u r.": "slur", "i  d  i  o  t": "idiot", "i\td\ni o t.": "idiot", '"1 d 1 0 t",': "idiot", "s t u p i d !": "stupid",
    }.items():
        assert list(letters.spaced_words(f"said {disguised} there", decoder)) == [word], disguised
    for plain in ("10", "2024", "12:30", "***", "$", "-"):
        assert letters.words_of(plain, decoder) == []
    assert list(letters.spaced_words("a b and c d", decoder)) == []
    assert letters.words_of("ab**" * 20_000, decoder)  # a long string ends soon


def test_the_decoder_finds_the_cheapest_of_all_readings():
    # Letter costs and strings made up for the test.
    rng = np.random.default_rng(6)
    costs = rng.uniform(0, 6, letters.SYMBOLS**letters.ORDER)
    costs[::letters.SYMBOLS] += 6  # blanks are dear, so letters are worth reading

    @functools.cache
    def cheapest(rest: str, context: int) -> tuple[float, str]:
        if not rest:
            return 0.0, ""
        if rest[0].isalpha():
            choices = [(rest[0], 0.0)]
        else:
            choices = [(c, letters._SIGN) for c in letters.LOOKS_LIKE.get(rest[0], "")] + [(" ", 0.0)]
        choices += [("", letters._GAP)] if rest[0] in letters._GAPS else []
        found = []
        for letter, cost in choices:
            to = context
            if letter and not (letter == " " and context % letters.SYMBOLS == 0):
                gram = context * letters.SYMBOLS + letters._symbol(letter)
                cost, to = cost + costs[gram], gram % letters.SYMBOLS**3
            more, word = cheapest(rest[1:], to)
            found.append((cost + more, letter + word))
        return min(found)

    decoder = letters.Decoder(costs)
    for _ in range(300):
        text = "x" + "y".join("".join(rng.choice(list("1|0 -"), 7)) for _ in range(4)) + "z"
        start = letters._symbol("x")
        assert decoder.read(text) == ("x" + cheapest(text[1:] + "\n", start)[1]).split()


def test_without_labels_every_score_is_a_half(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, none)).collect()
    assert np.allclose([r.toxicity for r in scored], 0.5)
