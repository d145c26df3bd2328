import math
import random
from collections import Counter

import pytest

from flagfall.llm.fertility import MEASURES, FertilityMeter, Vocabularies
from flagfall.llm.quality_rules import BANDS, QualityBounds, QualityRules
from tests.builders import collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

PROSE = {
    "en": "The harbour was quiet that morning, and the fishermen mended their nets while they waited for the "
    "tide to turn. Nobody expected the storm that arrived before noon.",
    "de": "Der Hafen war an diesem Morgen still, und die Fischer flickten ihre Netze, während sie auf die Flut "
    "warteten. Niemand rechnete mit dem Sturm, der noch vor Mittag kam.",
    "vi": "Sáng hôm đó bến cảng rất yên tĩnh, và những người đánh cá vá lưới trong khi chờ thủy triều lên. "
    "Không ai ngờ rằng cơn bão sẽ đến trước buổi trưa.",
    "ru": "В то утро в гавани было тихо, и рыбаки чинили свои сети, пока ждали прилива. Никто не ожидал шторма,"
    " который пришёл ещё до полудня и не стихал до вечера.",
    "el": "Το λιμάνι ήταν ήσυχο εκείνο το πρωί και οι ψαράδες μπάλωναν τα δίχτυα τους περιμένοντας την "
    "παλίρροια. Κανείς δεν περίμενε την καταιγίδα που ήρθε πριν από το μεσημέρι.",
    "ar": "كان الميناء هادئا في ذلك الصباح وكان الصيادون يصلحون شباكهم وهم ينتظرون المد ولم يتوقع أحد العاصفة "
    "التي وصلت قبل الظهر واستمرت حتى المساء",
    "hi": "उस सुबह बंदरगाह शांत था और मछुआरे ज्वार की प्रतीक्षा करते हुए अपने जाल ठीक कर रहे थे। किसी को उस "
    "तूफान की उम्मीद नहीं थी जो दोपहर से पहले आ गया।",
    "ko": "그날 아침 항구는 조용했고 어부들은 밀물을 기다리며 그물을 고치고 있었다. 정오가 되기 전에 큰 폭풍이 올 것이라고 생각한 사람은 마을에 아무도 없었다.",
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngram_counts = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated_positions = {
        i + j
        for i in range(len(words))
        if ngram_counts[tuple(words[i : i + 8])] > 1
        for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_reference_for_edge_case_and_boundary_texts(spark):
    phrase = " ".join(f"r{n}" for n in range(9))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n x\nx\n\n\n \n \nx\r\n<#>|*",
        generate_prose(1, 19),
        generate_prose(1, 20),
        generate_prose(1, 20),
    ]
    texts += [
        f"{phrase} {' '.join(map(str, range(n_fillers)))} {phrase}"
        for n_fillers in (41, 42)
    ] + [generate_prose(2, 3000) * 3]
    result = QualityRules().judge(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    )
    assert collect_rows(result, "doc_id", *COUNTS) == [
        (n, *compute_expected_counts(text)) for n, text in enumerate(texts)
    ]
    assert result.filter(
        "base_failed AND kept OR kept IS NULL OR words != 'theirs'"
    ).isEmpty()


def test_fertility_metrics_match_full_text_tokenisation(spark):
    texts = [*PROSE.values(), " ".join(generate_prose(3).split())]
    meter = FertilityMeter(*Vocabularies.in_folder().read(spark))
    for doc_id, *metrics in collect_rows(
        QualityRules().judge(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        *MEASURES,
    ):
        text = texts[doc_id]
        pieces, tokens = meter.pieces.encode(text), meter.bpe.encode_ordinary(
            " " + text
        )
        equal_pairs = sum(a == b for a in tokens for b in tokens) - len(tokens)
        entropy = -math.log2((equal_pairs + 1) / (len(tokens) * (len(tokens) - 1) + 1))
        byte_fallback_rate = sum(map(meter.pieces.is_byte, pieces)) / len(pieces)
        assert metrics == pytest.approx(
            [len(text.replace(" ", "")) / len(tokens), byte_fallback_rate, entropy]
        )


def test_filter_keeps_multilingual_prose_and_drops_corrupted_text(spark):
    # Deliberately corrupted texts, all of which pass the base rule.
    rng = random.Random(5)
    words = generate_prose(4).split()
    corrupted_texts = [
        " | ".join(words),
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        " ".join("".join(rng.choices("qXzKj7Wv0Q", k=9)) for _ in words),
        " ".join(word + chr(rng.randrange(0x1F700, 0x1F770)) for word in words),
        " ".join(str(rng.random()) for _ in words),
    ]
    rows = [(n, text, lang) for n, (lang, text) in enumerate(PROSE.items())] + [
        *enumerate(corrupted_texts, 100)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    filtered = QualityRules().filter(docs)
    assert filtered.dtypes == docs.dtypes
    assert collect_values(filtered, "doc_id") == list(range(len(PROSE)))
    assert QualityRules().judge(docs).filter("base_failed").isEmpty()


def test_filter_keeps_prose_and_drops_random_letters_in_non_latin_scripts(spark):
    # Both the prose and the random letters are synthetic test data.
    valid_texts = [
        PROSE["hi"],
        "সেদিন সকালে বন্দর শান্ত ছিল এবং জেলেরা জোয়ারের অপেক্ষায় তাদের জাল মেরামত করছিল। দুপুরের আগে যে ঝড় "
        "এসেছিল তা গ্রামের কেউ আশা করেনি।",
        "Այդ առավոտ նավահանգիստը խաղաղ էր, և ձկնորսները նորոգում էին իրենց ցանցերը։ Գյուղում ոչ ոք չէր սպասում "
        "այն փոթորկին, որը եկավ կեսօրից առաջ։",
        "იმ დილით ნავსადგურში სიმშვიდე იყო და მეთევზეები თავიანთ ბადეებს აკეთებდნენ. სოფელში არავინ ელოდა იმ "
        "ქარიშხალს, რომელიც შუადღემდე მოვიდა და საღამომდე არ ჩამდგარა.",
    ]
    rng, random_texts = random.Random(7), []
    for start in (
        0x540,
        *range(0x900, 0xB00, 0x80),
        *range(0xB80, 0xE80, 0x80),
        0xF40,
        0x1000,
        0x10C0,
        0x1780,
    ):
        letters = [
            letter for letter in map(chr, range(start, start + 64)) if letter.isalpha()
        ]
        random_texts.append(
            " ".join(
                "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(150)
            )
        )
    docs = make_documents_df(spark, enumerate(valid_texts + random_texts))
    assert collect_values(QualityRules().filter(docs), "doc_id") == list(
        range(len(valid_texts))
    )
    assert QualityRules().judge(docs).filter("base_failed").isEmpty()


def test_language_bounds_override_script_bounds(spark):
    rules = QualityRules(bands=BANDS | {"en": QualityBounds(3.0, 7.0, 0.1, 5.0)})
    docs = make_documents_df(
        spark,
        [
            (1, generate_prose(6), "en"),
            (2, generate_prose(6), "fi"),
            (3, generate_prose(6), None),
            (4, PROSE["en"], "en"),
        ],
    )
    assert collect_values(rules.filter(docs), "doc_id") == [2, 3, 4]
    assert rules.filter(docs.drop("lang")).count() == 4


def test_empty_input_returns_no_rows(spark):
    assert QualityRules().judge(make_documents_df(spark, [])).collect() == []
