"""Row-wise text operators: page text, secrets, tokens, token blocks and languages."""

import base64
import hashlib
import json
import os
import random

import pytest
import tiktoken
from tokenizers import Tokenizer

from starloom.llm import byte_bpe, byte_level_ids, html_text, language_mix, secret_scan, token_blocks

ODD_TEXTS = [None, "", " ", "  a  b ", "it's\n\n 12 ümlaut… ", "x\x1c \x85 y", "é" * 3000, "<|endoftext|> end", "tab\t tab 　 wide", " lead", "a b c"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_tokens_equal_the_public_library_and_round_trip(spark, folder):
    path = byte_bpe.ranks_file(folder)
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    library = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([*enumerate(ODD_TEXTS), (None, "a"), (3, "a")], "doc_id long, text string")
    for row, (_, text) in zip(byte_bpe.encode_and_decode(docs.coalesce(1), path).collect(), [*enumerate(ODD_TEXTS), (None, "a"), (3, "a")]):
        assert memoryview(bytes(row.ids)).cast("I").tolist() == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode() and row.n_tokens == len(row.ids) // 4


def test_token_blocks_read_back_in_order(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = list(enumerate(ODD_TEXTS * 3))
    random.Random(4).shuffle(rows)
    blocks = token_blocks.write_token_blocks(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, 2)
    got = sorted(token_blocks.read_token_blocks(*blocks).collect())
    start = 0
    for row, (name, text) in zip(got, sorted(rows, key=lambda r: r[0]), strict=True):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, memoryview(bytes(row.ids)).cast("I").tolist()) == (name, start, len(want), want)
        start += len(want)


def test_words_of_token_blocks_are_encoded_together(folder, monkeypatch):
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        ours = byte_level_ids.ByteLevelIds(file.read())
    theirs = Tokenizer.from_file(path)
    theirs.encode_special_tokens = True
    calls, encode = [], ours._encode
    monkeypatch.setattr(ours, "_encode", lambda texts: calls.extend(texts) or encode(texts))
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=9)) + rng.choice(["", ".", "!?", "'s", "7", "'d,", "é"]) for _ in range(6400)]
    texts = ["".join(word + rng.choice("  \n") for word in words[i:i + 64]) + "end" for i in range(0, 6400, 64)]
    assert [list(memoryview(ids).cast("I")) for ids in ours.pack(texts)] == [theirs.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(calls) <= 120
    # made up: white space and signs in places where words and pre-tokens meet
    bits = ["a", "B", "é", "'s", "'", "1", "½", "中", " ", "  ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u3000", ".", "?!", "<|endoftext|>", "\x00", "Ġ", "Ċ"]
    texts = ["", " ", "\n", *("".join(rng.choices(bits, k=rng.randint(1, 9))) for _ in range(20000))]
    assert [list(memoryview(ids).cast("I")) for ids in ours.pack(texts)] == [theirs.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_blocks_of_an_empty_table(spark, folder):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_blocks.token_block_index(*token_blocks.write_token_blocks(empty, os.path.join(folder, "byte_bpe_50k.json"), 2)).count() == 0


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + content


def test_secrets_are_found_by_pattern_and_structure(spark):
    # all credentials here are made up for the test
    number = der(2, b"\x01" * 60)
    key = base64.b64encode(der(0x30, der(2, b"\0") + number * 8)).decode()
    lines = "\n".join(key[i:i + 64] for i in range(0, len(key), 64))
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2ln"
    texts = {"PassWord = 'abcdefghijkl'": ["assign:0:24"], "ſecret: abcdefghijkl": [], "password=secret: abcdefghijklm": [],
             "AKIA" + "Z" * 14: ["access:0:18"], "AKIA" + "Z" * 13: [], "é " + "0af" * 6: ["hex:2:20"],
             f"see {signed} ok": [f"signed_token:4:{4 + len(signed)}"], signed.replace("eyJ", "eyK"): [],
             f"KEY-----\n{lines}\n-----END": [f"private_key:9:{9 + len(lines)}"], f"{lines}\nplain": [f"private_key:0:{len(lines)}"],
             base64.b64encode(bytes(range(200))).decode(): [], "": []}
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string").coalesce(1)
    rows = secret_scan.find_secrets(docs).collect()
    for row, (text, want) in zip(rows, [*texts.items(), (None, [])], strict=True):
        assert row.spans == ",".join(want), text
        base = [span for span in want if span.split(":")[0] in ("assign", "access", "hex")]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()


def test_private_keys_are_found_however_their_lines_are_joined():
    # all keys here are made up for the test
    number = der(2, b"\x01\xfb\xef\xbe" * 15)
    data = der(0x30, der(2, b"\0") + number * 8)
    string = lambda value: len(value).to_bytes(4, "big") + value
    openssh = secret_scan.OPENSSH + string(b"none") * 2 + string(b"") + (1).to_bytes(4, "big") + string(b"p" * 51) + string(b"k" * 150)
    for raw in (data, openssh):
        key = base64.b64encode(raw).decode()
        lines = [key[i:i + 64] for i in range(0, len(key), 64)]
        armour = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----\n"
        whole_file = base64.b64encode(armour.encode()).decode()
        for own in ("\n".join(lines), "\\n".join(lines), "\\r\\n".join(lines), "\n    ".join(lines), " \r\n\t".join(lines), " ".join(lines),
                    base64.urlsafe_b64encode(raw).decode(), whole_file):
            for before, after in (("KEY-----\\n", "\\n-----END"), ("key: |\n    ", "\n    next words"), ('"', '"'), ("M" * 50 + "\n", "\n-----END")):
                assert secret_scan.confirmed_spans(before + own + after) == [(len(before), 4, len(before + own))], (own[:80], before)
    public = base64.b64encode(der(0x30, der(0x30, der(6, b"\1\2")) + der(3, b"\1" * 90))).decode()
    assert secret_scan.confirmed_spans(public) == secret_scan.confirmed_spans(base64.b64encode(f"-----BEGIN PUBLIC KEY-----\n{public}".encode()).decode()) == []


def test_main_text_leaves_out_what_surrounds_it(spark):
    prose = "A sentence with words, and &amp; more of them. Another one, too."
    plain = prose.replace("&amp;", "&")
    around = "<div class='menu'><a href=x>Home</a></div><form>Name, please. <input></form>"
    comments = "<div id=comments><p>Nice text, thanks. I liked it, really.</p></div>"
    pages = [f"<body>{around}<article><h1>Title</h1><p><b>{prose}<br><p>Short</p></article>{comments}<footer>c</footer>",
             f"<html><script>var t='<p>no</p>';</script>{around}<div class=text><p>{prose}</p>\n<p>{prose}</p></div>{comments}",
             None, "", "<p", "plain  text", "<nav>only menus</nav>"]
    want = [f"Title\n{plain}\nShort", f"{plain}\n{plain}", "", "", "", "plain text", ""]
    rows = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages)], "page_id long, url string, html string").coalesce(1)
    assert [(r.text, r.n_chars) for r in html_text.extract_pages(rows).collect()] == [(text, len(text)) for text in want]


def test_main_text_keeps_short_parts_and_articles_in_named_regions():
    prose = "A sentence, with words; and more of them: always. " * 10
    body = f"<h2>Title</h2>{f'<p>{prose}</p>' * 6}<ul>{'<li>Fifteen letters</li>' * 5}</ul><table><tr><td>7</td><td>kg</td></tr></table>"
    want = "\n".join(["Title", *[prose.strip()] * 6, *["Fifteen letters"] * 5, "7", "kg"])
    menu = "<ul><li><a href=x>Home</a></li><li><a href=y>News</a></li></ul>"
    comments = f"<div id=comments><article class=comment-body><p>{prose * 3}</p></article></div>"
    for page in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div class=text>{body}</div>", f"<div class='page has-sidebar'><article>{body}</article></div>",
                 f"<div class=no-sidebar><div>{body}</div><div class=sidebar>Other things, too.</div></div>"):
        assert html_text.main_text(f"<body>{menu}{page}{comments}<div class=footer>Imprint</div>") == want, page[:40]


def test_languages_of_held_out_and_mixed_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    names, table = language_mix.learn_languages(docs.where("doc_id % 5 != 0"), "lang", "text")
    found = language_mix.predict_languages(docs.where("doc_id % 5 = 0"), names, table).join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    odd = [(1, None), (2, ""), (3, "12 … !"), (4, "12 € 14 € 15 € 20 € 30 €"), (5, "😀 😀 😀 😀 😀"), (6, "٣ ٤ ٥ ٦ ٧"), (None, "the and of that with")]
    rows = language_mix.predict_languages(spark.createDataFrame(odd, "doc_id long, text string").coalesce(1), names, table).collect()
    assert [r.lang_pred for r in rows] == ["und"] * 6 + ["en"] and all(0 <= r.score <= 1 for r in rows)
