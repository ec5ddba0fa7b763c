from meterline.llm.language import WORDS, words_of


def test_number_characters_separate_words():
    assert words_of("Ab²c d½ 7e_f Ⅷ 𐄇g " + "x" * 30) == ["ab", "c", "d", "e", "f", "g", "x" * 24, "x" * 6]
    assert words_of("² Ⅷ 12") == [] and len(WORDS.pattern) < 50
