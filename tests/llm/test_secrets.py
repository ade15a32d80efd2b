"""Pseudonyms of secrets leave nothing of them to read. All secrets are made up."""

from __future__ import annotations

import random
import string

import pytest

from proxiloc.llm.pseudonyms import Pseudonyms, pseudonymize

LETTERS = string.ascii_letters + string.digits


def longest_run(one: str, other: str) -> int:
    """The longest run of letters and digits that both have at the same place."""
    longest = run = 0
    for a, b in zip(one, other, strict=True):
        run = run + 1 if a == b and a.isalnum() else 0
        longest = max(longest, run)
    return longest


@pytest.mark.parametrize("length", [8, 22, 64, 160, 300, 1000, 5000])
def test_no_part_of_a_long_secret_stays(length):
    draw = random.Random(length)
    secrets = ["".join(draw.choices(LETTERS, k=length)) for _ in range(20)]
    new = [Pseudonyms(b"k").rewrite(f"token={secret}")[0].removeprefix("token=") for secret in secrets]
    assert len(set(new)) == 20
    # A letter stays by chance one time in 26, a digit one time in 10: a twentieth of all characters.
    same = sum(a == b for one, other in zip(secrets, new, strict=True) for a, b in zip(one, other, strict=True))
    assert same / (20 * length) < 0.05 + 0.8 / length**0.5 / 20**0.5
    assert max(map(longest_run, secrets, new)) <= 5


@pytest.mark.parametrize(
    ("before", "secret", "after"),
    [
        ("token: ", "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0In0.dBjftJeZ4CVPmB92K27uhbUJU1p1r", " is over"),
        ("password = '", "p@ss!w0rd#123", "'"),
        ('"password": "', "correct horse, battery", '"}'),
        ("password=", "p@ss!w0rd#123", ", user=me"),
    ],
)
def test_secrets_are_replaced_to_their_end(before, secret, after):
    new, found = Pseudonyms(b"k").rewrite(before + secret + after)
    assert found == [{"kind": "secret", "start": len(before), "length": len(secret)}]
    assert new.startswith(before) and new.endswith(after)
    assert longest_run(secret, new[len(before) : len(before) + len(secret)]) <= 2


def test_names_with_other_letters_stay_apart():
    names = ["jörg", "jürg", "järg", "jorg", "jurg", "ωλγα", "ωλγη"]
    new = [Pseudonyms(b"k").rewrite(f"{name}@example.com")[0] for name in names]
    assert len(set(new)) == len(names) and not set(new) & {f"{name}@example.com" for name in names}


def test_a_clashing_column_gives_way(spark):
    rows = spark.createDataFrame([(1, "10.1.2.3", 5)], "doc_id long, text string, replaced int")
    assert [x["kind"] for x in pseudonymize(rows, b"k").first()["replaced"]] == ["ip"]
