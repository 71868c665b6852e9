"""Token bands keep running text and reject random letters in each script that has a band."""

from __future__ import annotations

import os
import random

import pytest

from ledgerflow.llm import fertility

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up reports of a town council's meeting about a bridge; scripts without spaces are cut into phrases.
CLEAN = {
    "latin": "Rada miasta spotkała się we wtorek, aby omówić nowy most, którego wielu mieszkańców chciało od lat. Nikt nie wiedział, ile będzie kosztował.",
    "cyrillic": "Городской совет собрался во вторник, чтобы обсудить новый мост, о котором жители города мечтали много лет. Никто не знал, сколько он будет стоить.",
    "greek": "Το δημοτικό συμβούλιο συνεδρίασε την Τρίτη για να συζητήσει τη νέα γέφυρα, την οποία πολλοί κάτοικοι ήθελαν εδώ και χρόνια. Κανείς δεν ήξερε πόσο θα κοστίσει.",
    "arabic": "اجتمع مجلس المدينة يوم الثلاثاء لمناقشة الجسر الجديد الذي أراده كثير من السكان منذ سنوات. لم يكن أحد يعرف كم سيكلف بناء هذا الجسر.",
    "hebrew": "מועצת העיר התכנסה ביום שלישי כדי לדון בגשר החדש שתושבים רבים רצו במשך שנים. איש לא ידע כמה הוא יעלה ומתי יסתיימו העבודות.",
    "devanagari": "नगर परिषद की बैठक मंगलवार को नए पुल पर चर्चा करने के लिए हुई जिसे कई निवासी वर्षों से चाहते थे। किसी को नहीं पता था कि इसकी लागत कितनी होगी।",
    "thai": "สภาเมือง ประชุมกัน เมื่อวันอังคาร เพื่อหารือ เรื่องสะพานใหม่ ที่ชาวเมือง หลายคน ต้องการ มานาน หลายปี ไม่มีใครรู้ ว่าจะใช้เงิน เท่าไร",
    "hangul": "시의회는 화요일에 모여 많은 주민들이 오랫동안 바라던 새 다리에 대해 논의했다. 비용이 얼마나 들지 아는 사람은 아무도 없었다.",
    "kana": "市議会は 火曜日に 新しい橋について 話し合った。 多くの住民が 何年も前から この橋を 望んでいた。 いくらかかるのか 誰も 知らなかった。",
    "han": "市议会 星期二 开会讨论 新桥的问题， 许多居民 多年来 一直希望 修建这座桥。 没有人知道 这座桥 要花多少钱， 也不知道 什么时候 能够完成。",
}
LETTERS = {
    "latin": "az", "cyrillic": "ая", "greek": "αω", "arabic": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي", "hebrew": "את", "devanagari": "अह", "thai": "กฮ", "hangul": "가힣", "kana": "ぁゖ", "han": "一龥",
}


def random_text(letters: str, seed: int) -> str:
    """Words of random letters; two letters name a range."""
    draw = random.Random(seed)
    known = letters if len(letters) > 2 else [chr(code) for code in range(ord(letters[0]), ord(letters[1]) + 1)]
    return " ".join("".join(draw.choices(known, k=draw.randint(3, 9))) for _ in range(draw.choice([30, 100, 400])))


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(f"clean {script}", text) for script, text in CLEAN.items()]
    rows += [(f"random {script} {seed}", random_text(letters, seed)) for script, letters in LETTERS.items() for seed in range(50)]
    found = fertility.apply_quality_rules(spark.createDataFrame(rows, "doc_id string, text string"), f"{FOLDER}/byte_bpe_multi_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model")
    return {row.doc_id: row for row in found.collect()}


@pytest.mark.parametrize("script", CLEAN)
def test_script(verdicts, script):
    clean = verdicts[f"clean {script}"]
    assert (clean.script, clean.kept) == (script, True), clean
    junk = [verdicts[f"random {script} {seed}"] for seed in range(50)]
    assert {row.script for row in junk} == {script}
    assert [row for row in junk if row.kept] == []


def test_persian_is_not_judged_as_arabic():
    assert fertility.script_of("شورای شهر روز سه شنبه درباره پل جدید گفتگو کرد") == "other"


def test_every_band_is_tested():
    assert set(CLEAN) == set(LETTERS) == set(fertility.BANDS) - {"other"}
