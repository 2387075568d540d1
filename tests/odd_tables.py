"""Small edge-case input tables, each skewed so that one hot key has about a third of the rows.

All users, posts and songs are synthetic test data, and the malformed lines are
intentional.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1

_random = random.Random(7)
_START = datetime(2021, 4, 7, 20)


def _number_lines(lines: list[str], step: int = 3) -> list[tuple[int, str]]:
    return [(number * step, line) for number, line in enumerate(lines)]


def _user_dump() -> list[tuple]:
    locations = ["Oslo", " oslo ", "OSLO", "Åre", "", " ", "Oslo &amp; Åre"]
    valid_lines = [
        f'<row Id="{_random.choice([7, n, n])}" Reputation="{_random.choice([1, 1, 50, 900, n])}"'
        f' Location="{_random.choice(locations)}" />'
        for n in range(100, 190)
    ]
    return _number_lines(
        [
            '<?xml version="1.0" encoding="utf-8"?>',
            "<users>",
            "",
            '<row Id="1" Reputation="2147483647" DisplayName="falls later" />',
            '<row Id="2" Reputation="2147483648" />',
            '<row Id="3" Reputation="-2147483648" Views="+5" UpVotes=" 5" DownVotes="1.0" />',
            '<row Id="4" Reputation=" 5" />',
            '<row Id="5" reputation="5" AccountId="6" />',
            '<row AccountId="8" Reputation="5" />',
            '<row Id="" Reputation="5" />',
            '<row Reputation="1" Id="9" Reputation="+900" Id="010" Views="99999999999999999999" />',
            '<row Id="10" Reputation="900" CreationDate="2020-02-29T23:59:59.999" />',
            '<row Id="-1" Reputation="900" CreationDate="2021-02-29T00:00:00.000" />',
            '<row Id="åke" Reputation="901" LastAccessDate="2020-01-01T00:00:00" />',
            '<row Id="99999999999999999999" Reputation="901" DisplayName="" />',
            '<row Id="11" Reputation="901" AboutMe="says Id=" x="y" Location="Osl',
            '<row Id="12" Reputation="0" DisplayName=" &amp;lt; &#233;&#x1F642;&#xFEFF; &apos;"'
            ' AboutMe="&#0; &#xD800; &#x110000; &#X41; &nbsp; &amp &#; &#00065;&#xA;&" />',
            '<row Id="13" Reputation="٣" />',
            *valid_lines,
            '<row Id="1" Reputation="-4" />',
            '<row Id="10" Reputation="broken" />',
            "</users>",
        ]
    )


def _messages() -> list[tuple]:
    keys = ["e", "e", "e", "e", "a", "A", " a", "", None, "é", "é", "rare"]
    values = [
        "3",
        "25",
        "0",
        "7.25",
        " 7 ",
        "+4",
        "-3",
        ".5",
        "5.",
        "1e2",
        "-1E-2",
        "007",
    ]
    malformed_values = [
        None,
        "",
        " ",
        "3,5",
        "--4",
        "1d",
        "0x1p3",
        "Infinity",
        "nan",
        "7\n",
        "\t7",
        ".",
    ]
    rows = []
    for n in range(600):
        lateness = _random.choice([0, 0, 0, 0, 30, 59, 60, 61, 3000])
        sent_at = _START + timedelta(minutes=n // 4 * 10 - lateness)
        rows.append(
            (
                2**62 + n * n,
                _random.choice(["avg"] * 12 + ["AVG", "avg_trial"]),
                _random.choice([0, 0, 1, 2]),
                _random.choice([n, n, n // 2, n - 70]),
                None if n % 41 == 0 else sent_at,
                _random.choice(keys),
                _random.choice(malformed_values if n % 7 == 0 else values),
            )
        )
    nan_key_rows = [
        (n, "avg", 3, n, _START, "nan", value)
        for n, value in enumerate(["1", "NaN", "2"])
    ]
    return nan_key_rows + rows


LEXICON = {
    "good": 1,
    "great": 2,
    "bad": -1,
    "awful": -2,
    "плохо": -1,
    "süß": 1,
    "so": 0,
}


def _random_sentence() -> str:
    vocabulary = [*LEXICON, "GOOD", "Плохо", "the", "goodish", "bad,bad", "suss"]
    return " ".join(_random.choices(vocabulary, k=_random.randint(1, 4)))


def _posts() -> list[tuple]:
    topics = [
        "#COVID19",
        "post-pandemic",
        "Covid-19 coronavirus",
        "🙂covid19",
        "_pandemic_",
    ]
    near_misses = [
        "pandemics",
        "épandemic",
        "covid190",
        "covid 19",
        "𝒜covid19",
        "covidx19",
    ]
    places = [("Aland", "x")] * 3 + [
        ("ALAND", None),
        ("", ""),
        (None, None),
        ("null", "y"),
        None,
    ]
    rows = []
    for n in range(300):
        topic = _random.choice(near_misses if n % 5 == 0 else topics)
        prefix = _random_sentence() + _random.choice([" ", ". ", "!", "?\n", "\n"])
        text = f"{prefix}{topic} {_random_sentence()}"
        received_at = _START + timedelta(minutes=13 * n)
        rows.append(
            (
                n * 5,
                received_at,
                n % 280,
                _random.choice([1, 1, 2, 3, 4, 5, 99_999, None]),
                (
                    None
                    if n % 23 == 0
                    else received_at - timedelta(hours=_random.choice([0, 2, 120]))
                ),
                {3: None, 4: " \t\r\n", 6: "... good pandemic", 7: " "}.get(
                    n % 100, text
                ),
                _random.choice(["en"] * 9 + ["EN", "en ", None]),
                _random.choice(places),
            )
        )
    return rows


def _post_feed() -> list[tuple]:
    valid_lines = [
        json.dumps(
            {
                "id": _random.choice([50, n, n]),
                "text": f"édit {n} 🙂",
                "user": {"id": n},
            }
        )
        for n in range(100, 130)
    ]
    return _number_lines(
        [
            '{"delete":{"id":1}}',
            '{"id":1,"text":"deleted beforehand"}',
            '{"id":2,"created_at":"2021-04-01T04:20:00Z","user":{"id":2},'
            '"text":"a\\nb","lang":"en",'
            '"place":{"country":"Aland","town":"x"},"quoted":{"id":3,"lang":"sv"}}',
            '{"place":{},"id":-3,"created_at":"2021-04-31T00:00:00Z","user":{"id":"x"}}',
            '{"id":4,"place":"nowhere","user":[1],"lang":"en","created_at":"2021-04-01 04:20:00"}',
            ' {"id":9223372036854775807,"place":null,"text":null} ',
            '{"id":9223372036854775808,"delete":{"id":5}}',
            '{"id":5}',
            '{"id":6,"delete":{"id":2}}',
            '{"id":"7"}',
            '{"id":7.0}',
            '{"id":null}',
            '{"id":7} and more',
            '{"id":7}{"id":8}',
            '{"id":7},"end":1}',
            '[{"id":7}]',
            "{'id':7}",
            '{"id":7,"text":"cut off',
            '{"id":7,"user":{"id":2}',
            '{"id":7,"user":{"id":tru},"text":"x"}',
            '{"limit":{"missed":9}}',
            '{"delete":{"id":"2"}}',
            "",
            "17",
            *valid_lines,
            '{"id":2,"text":"edited, and without a place now"}',
            '{"delete":{"id":4}}',
            '{"delete":{"id":404}}',
            '{"id":1,"text":"still deleted"}',
            '{"id":9,"text":"good \\u0043ovid19","lang":"en","place":{"country":"Aland"}}',
            '{"id":9,"text":"bad pandemic","lang":"en","place":{}}',
            '{"id":10,"text":"good pandemic","lang":"en","place":"nowhere"}',
        ]
    )


def _rated_sentences() -> list[tuple]:
    ratings = [0, 1, 2, 3, 4, 4, -1, 9, None]
    rows = [
        (n, _random_sentence(), _random.choice(ratings), "train" if n % 4 else "test")
        for n in range(120)
    ]
    rows_without_tokens = [
        (200, None, 2, "train"),
        (201, "...", 2, "train"),
        (202, "", 0, "test"),
    ]
    return [*rows, *rows[:9], *rows_without_tokens]


def _members() -> list[tuple]:
    ages = [None, 30, 31, 31, 45, 45, 70]
    return [
        (1, "Hub", 40),
        (2, "Åsa", 35),
        (2, "Zed", 20),
        (3, None, 50),
        (3, "", 10),
        (4, "Twin", 60),
        (4, "Twin", None),
        (5, "Copy", -1),
        (5, "Copy", -1),
        (6, "Alone", 31),
        (7, None, None),
        (LOWEST_ID, "Lowest", 70),
        (HIGHEST_ID, "Highest", 70),
        *((n, f"M{n % 9}", _random.choice(ages)) for n in range(10, 70)),
        *((n, "Chain", 33) for n in range(100, 125)),
    ]


def _like_edges() -> list[tuple]:
    pairs = [
        *((_random.randrange(10, 75), 1) for _ in range(90)),
        *((_random.randrange(10, 75), _random.randrange(10, 75)) for _ in range(110)),
        *(
            (fake_id, liked_id)
            for fake_id in (80, 81, 82)
            for liked_id in range(10, 17 + fake_id % 2)
        ),
        *((n + 1, n) for n in range(100, 124)),
        *[(100, 1), (1, 1), (1, 2), (2, 1), (2, 1), (3, 3), (4, 5), (7, 3), (900, 901)],
        *[(LOWEST_ID, 2), (HIGHEST_ID, 2), (2, HIGHEST_ID)],
    ]
    return [
        (*pair, _random.choice([None, -1, 0, 5, 6, 9, 2**31 - 1])) for pair in pairs
    ]


def _song_lines() -> list[tuple]:
    valid_lines = [
        f"{n}\t{_random.choice(['Same', 'Same', f'Song {n}'])}\tArtist {n % 3}"
        for n in range(10, 130)
    ]
    return _number_lines(
        [
            "0\tOld title\tSomeone",
            '1\t"Unclosed \\/ quote\tSomeone\textra',
            "002\t\t Padded ",
            "3\t\t Padded ",
            "4\tNo artist\t",
            "5\tTwo fields",
            " 6\tPadded id\tSomeone",
            "1234567890123456789\tLong id\tSomeone",
            "",
            "0\tNew title\tSomeone",
            "0\tBroken again",
            "7\tNo tag line\tÖ",
            *valid_lines,
            *(f"{n}\tOnly copies\tSomeone" for n in (200, 201, 202)),
            "300\tLong\tSomeone",
            "301\tLonger\tÖ",
        ]
    )


def _song_tag_lines() -> list[tuple]:
    def sample_tag_ids(n: int) -> list[int]:
        base = list(range(20, 29)) if n % 3 else list(range(25, 31 + n % 4))
        extra = _random.sample(range(10, 40), _random.choice([0, 0, 0, 1, 2, 3]))
        return _random.sample(base + extra, len(base + extra))

    tags_by_song = {
        **{n: sample_tag_ids(n) for n in range(10, 130)},
        **{n: range(50, 57 + n % 2) for n in (200, 201, 202)},
        300: range(10, 73),
        301: range(10, 100),
    }
    return [
        (0, "0 1  2 002 x7 3.5 999 #"),
        (1, "1 0 3"),
        (2, "#"),
        (3, ""),
        (4, "0 1 1234567890123456789"),
        *((n, " ".join(map(str, tag_ids))) for n, tag_ids in tags_by_song.items()),
    ]


def _tag_lines() -> list[tuple]:
    return _number_lines(
        [
            "0, old name",
            "1,rock, paper",
            " 02 ,  Rock ",
            "3, Rock",
            "4,",
            "5 no comma",
            "x, bad id",
            "",
            "0, röck",
            "6, unused",
            *(f"{n}, tag {n}" for n in range(10, 100)),
        ]
    )


def _post_trees() -> list[tuple]:
    valid_trees = [
        "good",
        "unlisted",
        "(good bad)",
        "(BAD good)",
        "((good bad) (é (x good)))",
    ]
    deep_tree = "(" * 200 + "good" + " bad)" * 200
    malformed_trees = [
        None,
        "",
        "(good)",
        "(good bad é)",
        "((good bad) é",
        "(good bad) é",
        "( )",
    ]
    return [*enumerate([*malformed_trees, *valid_trees, deep_tree]), (99_999, "good")]


def _tree_weights() -> list[tuple]:
    terms = [
        (layer, output_index, i, j, _random.uniform(-0.6, 0.6))
        for layer, outputs, num_inputs in (
            ("compose", (1, 2), 4),
            ("classify", range(5), 2),
        )
        for output_index in outputs
        for i in range(num_inputs + 1)
        for j in (0, i)
    ]
    return [(number, *term) for number, term in enumerate(terms)]


TABLES = {
    "user_dump": _user_dump(),
    "kv_messages": _messages(),
    "posts": _posts(),
    "post_feed": _post_feed(),
    "sentiment_lexicon": list(LEXICON.items()),
    "rated_sentences": _rated_sentences(),
    "members": _members(),
    "like_edges": _like_edges(),
    "song_lines": _song_lines(),
    "song_tag_lines": _song_tag_lines(),
    "tag_lines": _tag_lines(),
    "post_trees": _post_trees(),
    "tree_words": [("<unk>", [0.1, 0.2]), ("good", [1.0, 0.3]), ("bad", [-1.0, 0.5])],
    "tree_weights": _tree_weights(),
}
