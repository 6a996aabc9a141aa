"""Edge-case rows for every table. All rows, including corrupted ones, are synthetic test data."""

from itertools import cycle

from tests.support import timestamp_at, make_message_rows

TITLES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "#1 kernel BUG takes the Server down ",
    "Baldwin swings into failure",
    'Ask: he said "hi", ok',
    '"',
    '""quoted""',
    "first line\nsecond line\r\nthird\rline",
    "back\\slash, and at the end\\",
    "self-made\u00a0growth\tusing video\x0bbased",
    "100% %25 %FF \uffff sure",
    "\ufeffmarked order",
    "Новости 🚀 café crash",
    "\u212aelvin İstanbul kernels error",
    "title",
    "words words words " * 400,
]
URLS = [
    None,
    "",
    "HTTPS://WWW.Example.test:8080/a,b",
    "http://www.www.example.test?q",
    "http://",
    "example.test/path",
    "https://example.test#top",
]
TIMES = [
    "1741000000",
    "1741090000",
    None,
    "",
    "0",
    "1741000000000",
    "-5",
    "86400\n",
    "٣",
    "07",
]

TEXTS = [
    None,
    "",
    "!!! 123",
    "the and of",
    "Ada Lovel met Ada in New York Times Square; ada didn't.",
    "Self-made HTTP://a.test/x http and http://b.test\u00a0tail xhttpx\x1cend",
    "C++ and .NET beat C++17, a::b and ASP.NET. Jordan, Jordan!",
    "🚀Zoë🚀 Zoëy éAda Ada2 Ada_ Ada² Colon:",
    "solar solar SOLAR panel \u212aelvin İstanbul isn't",
    "solar panel",
    "x" * 996 + " Ada Lovel and Jordan",
    "y " * 1200 + "New York",
]
POST_IDS = ["a", "b", "a", None, "", "stored", "i" * 20, "i" * 21, "🚀" * 20, "A", "c"]
SUBREDDITS = ["news", None, "", "News", "s" * 100, "s" * 101, " news"]

BROKEN_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    '[{"id": "x", "text": "in an array"}]',
    '{"id": "x", "text": "cut off',
    '{"id": "x", "text": "no brace"',
    '{"id": "x", "text": "trailing"} junk',
    '{"id": "x", "text": "one"}{"id": "y", "text": "two"}',
    '{"id": "x", "text": "one"},{"id": "y", "text": "two"}',
    "{'id': 'x', 'text': 'single quotes'}",
    '{"id": "x", "text": "bad \\q escape"}',
    '{"id": "x", "other": "bad \\q escape", "text": "fine"}',
    '{"id": "x", "text": "raw\ttab"}',
    b'{"id": "x", "text": "latin \xe9"}',
    '{"id": "a", "text": "x"}], "z": [1',
    '{"id": "a", "text": "x"}], "closed": true}',
    '{"id": "a", "text": "x"}], "values": [{"id": "b", "text": "y"}',
]
UNUSUAL_PAYLOADS = [
    {"id": 7, "text": 42, "title": True, "score": 3.7, "timestamp": 1741000000},
    {"id": "7", "text": "", "title": None, "score": "12", "timestamp": "1741000000"},
    {"id": 8, "text": "Ada", "score": 2**31, "timestamp": 10**10, "time": 1741003600},
    {"id": 9, "text": "Ada", "score": -(2**31), "timestamp": -1, "url": [1, "a"]},
    {"id": 10, "text": "Ada", "score": 5.0, "timestamp": 0, "extra": {"text": None}},
    {"ID": "x", "Text": "keys in another case"},
    '{"id": "twice", "text": "x", "score": {"k": 1, "k": 2}}',
    ' {"te\\u0078t" : "\\ud83d\\ude80 Ada" ,\n"id":"escaped"} ',
]


def _make_csv_lines() -> list[str]:
    quoted = ('"' + (title or "").replace('"', '""') + '",u,1' for title in TITLES)
    plain = [
        "",
        " ",
        "one",
        "a,b",
        "a,b,c,d",
        ",,",
        '"","",""',
        " a , b ,c ",
        "#a,b,c",
        "a\\,b",
    ]
    wide = "a,b,c" + ",x" * 30_000
    return [*quoted, *plain, wide, '"cut,off', 'a"b,c', '"a"b,c', "a\nb", 'a,b,c,"d']


def _make_post_fields() -> list[tuple]:
    return list(
        zip(cycle(POST_IDS), cycle(SUBREDDITS), cycle(TITLES), TEXTS * 11, strict=False)
    )


def _make_messages(payloads: list) -> list[tuple]:
    rows = make_message_rows(
        [*BROKEN_PAYLOADS, *UNUSUAL_PAYLOADS, *payloads], hours_apart=4
    )
    return [row for row in rows if row[0] not in (30, 32, 41)]


def _make_listings() -> list[tuple]:
    def make_entry(poll: int, rank: int) -> tuple:
        index = poll * 12 + rank
        story = (
            TITLES[index % len(TITLES)],
            URLS[index % len(URLS)],
            index,
            index % 5 or None,
        )
        fetched_story = (
            None if index % 4 == 0 else (None,) * 4 if index % 9 == 0 else story
        )
        return (
            poll,
            timestamp_at(minutes=poll // 2),
            rank,
            poll * 7 - rank,
            fetched_story,
        )

    entries = [make_entry(poll, rank) for poll in range(6) for rank in range(13)]
    return entries[::-1] + entries[:13]


TABLES = {
    "story_listings": _make_listings(),
    "story_messages": _make_messages(
        [
            {
                "id": index % 3,
                "title": title,
                "url": url,
                "time": 1741000000 + 9000 * index,
            }
            for index, (title, url) in enumerate(
                zip(TITLES * 2, cycle(URLS), strict=False)
            )
        ]
    ),
    "post_messages": _make_messages(
        [
            {"id": post_id, "subreddit": subreddit, "title": title, "text": text}
            for post_id, subreddit, title, text in _make_post_fields()
        ]
    ),
    "headline_lines": list(enumerate(_make_csv_lines(), -3)),
    "headlines": [
        (20 - index, *row)
        for index, row in enumerate(
            zip(TITLES * 2, cycle(URLS), cycle(TIMES), strict=False)
        )
    ],
    "posts": [
        (
            index,
            post_id,
            subreddit,
            title,
            "",
            index % 3 or None,
            text,
            None,
            timestamp_at(hours=index // 4),
        )
        for index, (post_id, subreddit, title, text) in enumerate(
            _make_post_fields(), -10
        )
    ],
    "stored_topics": [
        (1, "stored", "news", 0, "8133,2,3,4,5,6", timestamp_at(hours=1)),
        (2, "p1", "news", 0, "6,5,4,3,20,21", timestamp_at(hours=30, microseconds=1)),
        (3, "p2", None, 1, "20,21,3,4,30,31", None),
        (4, "p3", "News", None, "unknown", timestamp_at(hours=2)),
        (5, "p4", "", 1, None, timestamp_at(hours=2)),
        (6, "p5", None, None, "08133, 8133,,-1,10000,8133.0", None),
        (7, "p6", "news", 1, "1,1,2,3,4,5", timestamp_at(days=3)),
        (9, "", "news", 2, "", timestamp_at(days=3)),
    ],
    "stored_entities": [
        (index, *row)
        for index, row in enumerate(
            [
                ("p1", "Ada", "PERSON", timestamp_at(hours=23)),
                ("p1", "Ada", "PERSON", timestamp_at(hours=23)),
                ("p1", "Ada", "PERSON", timestamp_at(hours=25)),
                ("p1", "Ada", "PERSON", None),
                ("p1", "Ada", "ORG", timestamp_at(hours=23)),
                ("p1", "🚀", "ORG", timestamp_at(hours=23)),
                ("p1", "\uffee", "ORG", timestamp_at(hours=23)),
                ("p2", "Ada", "PERSON", timestamp_at(days=7)),
                ("p2", "Ada", "ORG", timestamp_at(days=8)),
                ("p2", "🚀", "ORG", timestamp_at(days=7)),
                ("p2", "\uffee", "ORG", timestamp_at(days=7)),
                ("p3", None, "ORG", timestamp_at(hours=5)),
                ("p3", None, "ORG", timestamp_at(hours=6)),
                ("p4", "ada ", None, None),
                ("", "", "", timestamp_at(hours=1)),
                ("lost", "Ada", "PERSON", timestamp_at(days=8)),
                ("undated", "Ada", "PERSON", None),
            ]
        )
    ],
    "labeled_texts": [
        (1, "Ada wins", "positive", [(0, 3, "PERSON"), (0, 3, "PERSON")]),
        (2, "Jordan is down", "neutral", [(0, 6, "GPE"), (10, 14, "DATE")]),
        (3, "Ada", "Positive", None),
        (4, None, "neutral", [(0, 3, "PERSON")]),
        (5, "", None, []),
        (
            6,
            "Bob",
            "positive",
            [(0, 3, None), (None, 3, "ORG"), None, (1500, 1503, "PERSON")],
        ),
        (10, "Ada and Jordan", "neutral", [(0, 3, "PERSON")]),
    ],
    "entity_names": [
        ("Ada", "PERSON"),
        ("Ada", "PERSON"),
        ("Ada Lovel", "PERSON"),
        ("New York", "GPE"),
        ("New York Times", "ORG"),
        ("Times Square", "GPE"),
        ("Jordan", "PERSON"),
        ("Jordan", "GPE"),
        ("C++", "PRODUCT"),
        (".NET", "PRODUCT"),
        ("a::b", "ORG"),
        ("Colon:", "ORG"),
        ("Zoë", "PERSON"),
        ("met Ada", "DATE"),
        ("solar", "org"),
        ("panel", None),
        ("", "ORG"),
        (None, "ORG"),
    ],
    "stop_words": [("the",), ("and",), ("of",), ("isn't",), ("Panel",), ("",)],
    "feed_searches": [
        (1, None, "All"),
        (2, "", "negative"),
        (3, "KERNELS?", "All"),
        (4, "KERNELS?", "positive"),
        (5, "НОВОСТИ|^ask:", "All"),
        (6, "(open", "All"),
        (7, "line.second", "All"),
        (8, ".*", "Neutral"),
        (9, "\\\\$", "neutral"),
    ],
}
