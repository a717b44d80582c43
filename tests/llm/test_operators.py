"""The other text operators on small made-up rows, odd ones included."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancebook.llm import chat, language, mixing, near_vectors, packing, pii, quality, token_counts
from balancebook.llm.tokens import Encoder, read_vocabulary

TEXTS = [None, "", " \n\t", "one", "a b a b a b", "x" * 5000, "a <|endoftext|> b", "word " * 3000, "é ü\n\né ü"]


def docs(spark, texts, **extra):
    rows = [(i, t, "s1" if i % 3 else None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("length", F.lit("clash"))


def test_packing_round_trip(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randrange(1, 900))) for _ in range(150)]
    rows = packing.packed(docs(spark, texts), capacity=256, with_ids=True).collect()
    encoder, by_doc, by_sequence = Encoder(read_vocabulary()), defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id][r.piece] = r
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = encoder.ids(text) + [2]
        pieces = [by_doc[i][k] for k in range(len(by_doc[i]))]
        assert b"".join(bytes(p.ids) for p in pieces) == np.array(ids, "<u2").tobytes()
        assert all(p.length == 256 for p in pieces[1:]) and pieces[0].ids_crc32 == zlib.crc32(np.array(ids[:pieces[0].length], "<u4"))
    for placed in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(by_sequence) <= 1.03 * sum(r.length for r in rows) / 256 + 1


def test_packed_sequences_follow_the_mix(spark):
    rng = random.Random(5)
    words = lambda low, high: " ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randrange(low, high)))
    # The large source has long texts and the small one short ones.
    rows = [(i, words(100, 400), "large") for i in range(600)] + [(i, words(5, 60), "small") for i in range(600, 2600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clashing = made.withColumn("_offset", F.lit("mine"))
    mix = mixing.in_mixed_order(clashing, {"large": 0.5, "small": 0.5}, block_bytes=2000)
    out = packing.packed_in_order(mix, capacity=256, with_ids=True, slots=20).collect()
    assert {r.doc_id for r in out} == set(range(2600)) and len({(r.doc_id, r.piece) for r in out}) == len(out)
    by_sequence, tokens = defaultdict(list), defaultdict(Counter)
    for r in out:
        by_sequence[r.sequence_id].append((r.offset, r.length))
        tokens[r.sequence_id // 50]["small" if r.doc_id >= 600 else "large"] += r.length
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for placed in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(placed)])
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 256
    # Both sources have their half until the small one runs out.
    small = sum(len(t) + 1 for _, t, s in rows if s == "small") / sum(len(t) + 1 for _, t, _ in rows)
    lasting = int(2 * small * len(by_sequence) / 50) - 1
    assert lasting >= 3 and all(0.35 < tokens[k]["small"] / tokens[k].total() < 0.65 for k in range(lasting))


def test_fullest_combination_is_the_fullest():
    counts = {7: 1, 5: 2, 4: 3, 3: 1}
    assert sum(k * n for k, n in packing.fullest(counts, 16).items()) == 16
    assert packing.combinations({10: 2}, 10) == [({10: 1}, 2)]


def test_token_histogram_answers_every_limit(spark):
    encoder = Encoder(read_vocabulary())
    lengths = [len(encoder.ids(t)) for t in TEXTS]
    table = token_counts.length_histogram(docs(spark, TEXTS))
    for limit in (0, 1, 5, 100, 10_000):
        assert token_counts.kept_tokens(table, limit) == sum(min(n, limit) for n in lengths)
    for r in table.collect():
        own = [n for i, n in enumerate(lengths) if ("s1" if i % 3 else None) == r.source]
        assert (r.kept_tokens, r.longer_docs) == (sum(min(n, r.length) for n in own), sum(n > r.length for n in own))


@pytest.mark.parametrize("weights", [{"a": 0.7310585, "b": 0.2689415}, {"a": 0.5, **{f"s{i}": 0.5 / 999 for i in range(999)}},
                                     {f"s{i}": (i + 1) ** 0.7 for i in range(1000)}])
def test_every_source_stays_within_a_block_of_its_weight(weights):
    exact = {s: Fraction(w) for s, w in weights.items()}
    seen, total, order = Counter(), sum(exact.values()), mixing.earliest_deadline_first(dict.fromkeys(weights, 10 ** 6), weights)
    for now, (source, block) in zip(range(1, 5001), order):
        assert block == seen[source]
        seen[source] += 1
        if now % 29 == 0 or len(weights) == 2:
            assert all(abs(seen[s] * total - now * w) < total for s, w in exact.items())


def test_remaining_sources_share_the_slots_of_one_that_ran_out():
    order = [s for s, _ in mixing.earliest_deadline_first({"a": 3, "b": 40, "c": 20, "none": 0}, {"a": 2, "b": 1, "c": 1, "none": 9})]
    assert Counter(order) == {"a": 3, "b": 40, "c": 20} and "a" not in order[6:]
    after = order[order.index("a", 4) + 1:] if "a" in order[4:] else order[6:]
    assert all(abs(after[:n].count("b") - n / 2) < 1 for n in range(1, 30))


def test_mix_places_every_document_once(spark):
    texts = TEXTS + [f"text {i} " * (i % 40) for i in range(300)]
    rows = mixing.mixed(docs(spark, texts), block_bytes=500).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert len({(r.slot, r.offset) for r in rows}) == len(rows)
    assert len({(r.source, r.block, r.slot) for r in rows}) == len({r.slot for r in rows})
    with pytest.raises(ValueError):
        mixing.mixed(docs(spark, texts), weights={"s1": 1.0})


@pytest.mark.parametrize("texts", [["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "|>\n<|nl|>"], [None, "", "0", "1", "<"]])
def test_chat_round_trip(spark, texts):
    # Made-up turns, some of which quote the template's marks.
    turns = [(7, i, "assistant" if i % 2 else "us\ner", t) for i, t in enumerate(texts)]
    row = chat.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert chat.parsed(row.formatted) == [(r, t or "") for _, _, r, t in turns]
    assert [chat.unescape(row.formatted[s.start:s.end]) for s in row.loss_spans] == [t or "" for _, i, _, t in turns if i % 2]


def test_span_of_a_text_that_nothing_precedes():
    assert chat.text_spans([("user", "ab"), ("user", "")], lambda turns: "".join(f"{t};" for _, t in turns)) == ("ab;;", [(0, 2), (3, 3)])


def test_template_that_rewrites_history_is_reported():
    newest_first = lambda turns: "".join(f"[{r}:{t}]" for r, t in reversed(turns))
    assert chat.text_spans([("user", "a"), ("assistant", "b")], newest_first)[1] is None


def test_context_finds_unseen_identifiers(spark):
    # Made-up numbers: valid cards after "card", and one that fails the check digit.
    cards = [f"4{i:014d}" for i in range(12)]
    check = lambda n: next(str(d) for d in range(10) if sum(
        v if k % 2 == 0 else v * 2 - 9 * (v > 4) for k, v in enumerate(map(int, reversed(n + str(d))))) % 10 == 0)
    texts = [f"my card {c}{check(c)} x{i}" for i, c in enumerate(cards)] + ["my card 1234567 here", "order 7654321 here", None, ""]
    found = {(r.doc_id, r.kind, r.value, r.base) for r in pii.personal_data(docs(spark, texts)).collect()}
    assert (12, "card", "1234567", False) in found and len(found) == 13
    masked = {r.doc_id: r.text for r in pii.redacted(docs(spark, texts)).collect()}
    assert masked[12] == "my card [CARD] here" and masked[13] == texts[13] and masked[14] is None and masked[15] == ""


def test_context_finds_grouped_short_and_mostly_unseen_identifiers(spark):
    # Made-up numbers: twelve in international form after "phone", and more in other forms.
    unseen = ["0171 234 5678", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "48213", "(030) 123456"]
    texts = [f"phone +49 171 55512{i:02d} now" for i in range(12)] + [f"my phone {v} please" for v in unseen]
    ordinary = ["at 5 o'clock", "at 12:30 sharp", "in 2019 or 48999 times"]
    # "at" stands before phone numbers and before ordinary numbers, so it says nothing.
    texts += ordinary + [f"at +49 171 55513{i:02d} now" for i in range(12)] + [f"at {i} here" for i in range(9)] + ["at 51234 metres"]
    masked = {r.doc_id: r.text for r in pii.redacted(docs(spark, texts)).collect()}
    assert [masked[12 + i] for i in range(5)] == ["my phone [PHONE] please"] * 5
    assert [masked[17 + i] for i in range(3)] == ordinary and masked[len(texts) - 1] == "at 51234 metres"


def luhn(digits):
    return sum(v if k % 2 == 0 else v * 2 - 9 * (v > 4) for k, v in enumerate(map(int, reversed(digits)))) % 10 == 0


def test_fixed_patterns_equal_brute_force(spark):
    rng = random.Random(11)
    # Made-up fragments that join into valid, broken and adjoining identifiers.
    parts = ["a.b@c.de", "@", "x@y", ".", "1.2.3.4", "256.1.1.1", ".7", "4111111111111111", "4111 1111-1111 1111", "+49 (171) 555-1234", "+", "12", " ", " ", "-", "é", "word", "\n"]
    texts = [None, "", *["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(400)]]
    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)}
    rows = {r.doc_id: r for r in pii.listed_by_document(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, valid)) in enumerate(rules.items()) for m in re.finditer(pattern, text or "") if valid(m[0])]
        said = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert rows[i].base_sha256 == hashlib.sha256(said.encode()).hexdigest(), text
        assert [rows[i][f"n_{kind}"] for kind in rules] == [sum(f[3] == kind for f in found) for kind in rules]


def test_discovery_goes_on_and_tells_long_words_apart(spark):
    # Made-up numbers: each context is only learned from what the one before it found.
    seeds = [f"la +49 171 555{i:04d}" for i in range(12)]
    chain = [f"l{word} {k}0{i:04d}77" for k in range(6) for i in range(12) for word in ("abcdefg"[k], "abcdefg"[k + 1])]
    long = "y" * 60
    apart = [f"{long}a +49 171 556{i:04d}" for i in range(12)] + [f"{long}b 8123457"]
    found = {r.doc_id for r in pii.personal_data(docs(spark, seeds + chain + apart)).filter("not base").collect()}
    assert found == set(range(12, 12 + len(chain)))
    clashing = docs(spark, ["call a@b.cd", None]).withColumn("_spans", F.lit(1))
    assert [r.text for r in pii.redacted(clashing).orderBy("doc_id").collect()] == ["call [EMAIL]", None]


def test_spans_apart_from_others(spark):
    rng = random.Random(12)
    span = lambda: (rng.randrange(3), *sorted(rng.sample(range(60), 2)))
    spans, taken = [span() for _ in range(200)], [span() for _ in range(12)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, start long, end long")
    want = Counter(s for s in spans if not any(s[0] == t[0] and s[1] < t[2] and t[1] < s[2] for t in taken))
    assert Counter(tuple(r) for r in pii._apart(frame(spans), frame(taken)).collect()) == want


def test_read_back_of_a_template_that_rewrites_history(spark):
    newest_first = lambda turns: "".join(chat.marked_turns([t]) for t in reversed(turns))
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    row = chat.read_back(chat.formatted_chats(turns, newest_first)).first()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (2, None, None)


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choices(["the", "of", "and", "with", "to", "that", "house", "river", "stone", "green"], k=80))
    rows = {r.doc_id: r for r in quality.judged(docs(spark, [prose() for _ in range(40)] + ["#$% " * 100, "few words", None, ""])).collect()}
    assert all(rows[i].kept for i in range(40) if not rows[i].base_failed)
    assert not any(rows[i].kept for i in range(40, 44)) and rows[42].n_words == 0 and rows[40].n_repeat_words == 100


def test_repeated_lines_are_compared_untrimmed(spark):
    texts = ["foo\r\nfoo\r\n", "foo\nfoo ", "  foo\nbar\n  foo", "  foo\nfoo", "\n\nfoo\nfoo\n \n"]
    rows = sorted(quality.measured(docs(spark, texts)).select("doc_id", "n_lines", "n_dup_lines").collect())
    assert [tuple(r)[1:] for r in rows] == [(2, 1), (2, 0), (3, 1), (2, 0), (2, 1)]


@pytest.mark.parametrize("text", [
    "Он не был дома, и я не знал, что это за книга у него, но она была на столе, а как он из города и от кого к нам с ней ехал, по правде, в том и вопрос",
    "Nie wiem, jak to jest, że w domu i na ulicy nie ma nikogo, ale po obiedzie poszedł do lasu z psem, a od rana za oknem się chmurzy o tej porze",
])
def test_function_words_of_further_languages(spark, text):
    assert quality.votes(quality.measured(docs(spark, [text]))).first().missing_function_words == 1


def test_language_of_held_out_texts(spark):
    words = {"en": "the house and that with thing", "de": "das haus und nicht schule ich", "fr": "la maison avec les eaux que", "es": "casa pero niño ción una gente"}
    rng = random.Random(2)
    made = [(i, " ".join(rng.choices(words[k].split(), k=12)), k) for i in range(80) for k in words]
    rows = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit(rows.filter("doc_id < 40"))
    right = language.identified(rows.filter("doc_id >= 40"), model).count()
    answers = language.identified(rows.filter("doc_id >= 40").withColumn("doc_id", F.crc32("text").cast("long")), model)
    truth = {zlib.crc32(t.encode()): k for _, t, k in made}
    assert right == 160 and sum(truth[r.doc_id] == r.lang_pred for r in answers.collect()) >= 155
    none = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language.identified(none, model).collect()} == {("und", 0.0)}


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 16))
    x[200:300] = x[0] + 0.1 * rng.standard_normal((100, 16))
    x[300:320] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0])]
    got = {r.vec_id: r for r in near_vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (u @ u.T >= 0.9).sum(1) - 1
    assert [got[i].n_links for i in range(400)] == links.tolist()
    assert all(got[i].component_id == 0 for i in range(200, 300)) and all(got[i].component_id == 1 for i in range(300, 320))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(400, 405))


def test_both_ends_count_a_link_and_every_length_is_searched(spark):
    rng = np.random.default_rng(8)
    x = rng.standard_normal((3000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.standard_normal((1500, 24))
    aside -= (aside * x[:1500]).sum(1, keepdims=True) * x[:1500]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    x[1500:] = 0.901 * x[:1500] + (1 - 0.901 ** 2) ** 0.5 * aside  # pairs just above the threshold
    short = [(5000, [1.0, 2.0]), (5001, [2.0, 4.0]), (5002, [-1.0, 2.0]), (5003, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + short
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_copies(made, recall=0.9).collect()}
    assert len(got) == len(rows)
    assert all(got[i].n_links == got[i + 1500].n_links for i in range(1500)) and sum(got[i].n_links for i in range(1500)) > 1350
    assert [(got[i].n_links, got[i].component_id) for i in range(5000, 5004)] == [(1, 5000), (1, 5000), (0, 5002), (0, 5003)]


def test_vectors_are_sent_to_few_regions(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((12_000, 32)).astype(np.float32)
    x[6000:6100] = x[:100] + 0.1 * rng.standard_normal((100, 32))
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").repartition(4)
    sent, keep = [], near_vectors.saved

    def counted(df):
        if df.columns == ["entry", "copies", "vector", "home", "regions"]:
            df = keep(df)
            sent.append(df.agg(F.sum(F.size("regions"))).first()[0])
            return df
        return keep(df)

    monkeypatch.setattr(near_vectors, "saved", counted)
    got = {r.vec_id: r for r in near_vectors.near_copies(made).collect()}
    assert sent and sent[0] <= near_vectors.FEWEST_REGIONS * len(x)
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert [got[i].n_links for i in range(len(x))] == ((u @ u.T >= 0.9).sum(1) - 1).tolist()
    monkeypatch.setattr(near_vectors, "BLOCK_BYTES", 4 * 32 * 500)  # crowded regions, in blocks
    assert {r.vec_id: r for r in near_vectors.near_copies(made).collect()} == got


def test_empty_tables(spark):
    none = docs(spark, ["x"]).filter("false")
    for out in (packing.packed(none), mixing.mixed(none), pii.personal_data(none), quality.judged(none), token_counts.length_histogram(none),
                near_vectors.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert out.collect() == []


def test_quality_counts_equal_brute_force(spark):
    rng, space = random.Random(6), r"[^\x20\x09-\x0D]+"
    texts = [None, "", " ", "a", "a b", "a b c", "a a a a", "x y #|#   \n \n ", "é\r\né\r\n#&<"]
    texts += ["".join(rng.choice(["a", "b", "é", "#", "|"]) + rng.choice([" ", "  ", "\n", "\t", "\r\n", ""]) for _ in range(rng.randrange(1, 90))) for _ in range(120)]
    texts += [" ".join(map(str, range(300_000))) + " 7 8 9 10"]  # many different windows, and two that recur
    rows = {r.doc_id: r for r in quality.measured(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(space, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(space, x)]
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        covered = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == want, text and text[:80]
