"""Secrets behind long names and in lists. All credentials are made up for these tests."""

import pytest

from blotter.llm import secret_scan

KEY, OTHER = "wJ4lrXU7tnF3Mi9K2DEbPx8RfiCYz5Qk6hTgVa1s", "Zq8Lm2Vb4Nc7Rt5Wp1Xk9Js3Hd6Gf0Ty2Ue4Io8P"


def found(text):
    return [text[s.start:s.end] for s in secret_scan.find_secrets(text)]


@pytest.mark.parametrize("text", [
    f"aws_secret_access_key = {KEY}", f"AWS_SECRET_ACCESS_KEY={KEY}", f"export MY_CREDENTIAL_VALUE_2='{KEY}'",
    f"secret_access_key_of_the_account: {KEY} and more text"])
def test_values_of_long_names_are_found(text):
    assert found(text) == [KEY]


def test_padding_belongs_to_the_value():
    assert found(f"AWS_SECRET_ACCESS_KEY={KEY}==") == [f"{KEY}=="]


def test_lists_of_keys_are_found_to_the_end():
    assert found(f"our credentials: {KEY}, {OTHER}") == [KEY, OTHER]
    assert found(f"the parts are {KEY}, {OTHER}") == []
