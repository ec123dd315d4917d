"""Surrogates keep script, identity, format and check digits.  All people and numbers are made up for the tests."""

import re

import pytest

from starloom.llm import surrogates


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r.text for r in surrogates.replace_entities(docs, b"key").orderBy("doc_id").collect()]


def test_possessives_and_scripts(spark):
    dog, greek, han, brien = replaced(spark, "Mr Smith's dog. Smith left.", "Mr Παπαδόπουλος left.", "Mr 王伟 left.", "Mr O'Brien left.")
    assert (name := re.fullmatch(r"Mr (\w+)'s dog\. (\w+) left\.", dog)) and name[1] == name[2] != "Smith"
    assert re.fullmatch(r"Mr [Α-Ωα-ω]+ left\.", greek) and "Παπαδόπουλος" not in greek
    assert re.fullmatch(r"Mr [\u4e00-\u9fff]+ left\.", han) and "王伟" not in han
    assert re.fullmatch(r"Mr \w+ left\.", brien) and "Brien" not in brien


def test_one_phone_number_with_and_without_country_code(spark):
    long, short, bracket = replaced(spark, "+1 212-555-0199", "212-555-0199", "+1 (212) 555-0199")
    assert long == f"+1 {short}" and short != "212-555-0199"
    assert re.sub(r"\D", "", bracket) == re.sub(r"\D", "", long)


@pytest.mark.parametrize("attempt", range(20))
def test_check_digits_stay_valid(attempt):
    card = surrogates.surrogate(b"key", "card", "4111111111111111", attempt)
    digits = [int(c) for c in card]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    assert card[0] == "4" and len(card) == 16 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0
    iban = surrogates.surrogate(b"key", "iban", "GB82WEST12345698765432", attempt)
    assert re.fullmatch(r"GB\d\d[A-Z]{4}\d{14}", iban)
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
