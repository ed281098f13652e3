"""Generate a small synthetic export that is dense in edge cases. The malformed JSON is intentional.

Values are drawn from very short lists so that ties, duplicates, overlaps and reverted changes are frequent. The
timestamps include the exact cutoffs used by the jobs.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta

from trackledger.model import END, CURRENT_FLAG, EFFECTIVE_START, VERSION_NUMBER

TRACK_IDS = [
    "t1",
    "t1",
    "t1",
    "T1",
    "t1 ",
    "",
    "7",
    "t😀",
    "t￮",
    "x" * 32,
    *(f"t{n}" for n in range(2, 16)),
]
ALBUM_IDS = ["a1", "a1", "A1", "", "a2", "a3", "a4", "a😀", "a￮", "12"]
ARTIST_IDS = ["", "R1", *(f"r{n}" for n in range(1, 30))]
NAMES = [
    "",
    " one ",
    "ONE",
    'a||"b"\n\\c',
    "é",
    "é",
    "😀" * 255,
    "n" * 256,
    '{"a": 1}',
    "1.5",
    None,
]
DATES = [
    "2020",
    "2020-05",
    "0001-01-01",
    "2024-02-29",
    "2023-02-29",
    "0000",
    "2024-13",
    "2024-1-5",
    "2020\n",
    "",
    None,
]
EDGE_CASE_JSON_VALUES = [
    None,
    7,
    "7",
    "-7",
    " 7",
    1.5,
    "1.5",
    True,
    "true",
    "TRUE",
    "",
    2**31,
    -(2**31),
    2020,
    [],
    {"id": "x"},
]
NON_OBJECT_JSON = ["3", "null", '"text"', '[{"id": "t1"}]', "true"]
MALFORMED_JSON = [
    '{"id": "t1"',
    '{"id": "t1"} x',
    '{"id": "t1"}{"id": "t2"}',
    '{"id": "t1"}]',
    "1,2",
    "{'id': 't1'}",
    "\x0b",
]
BLANK_LINES = ["", " \t", "\r", "\n"]

ONE_MICROSECOND = timedelta(microseconds=1)
TIMESTAMPS = [
    datetime(2024, 2, 10, 7),
    datetime(2024, 3, 1) - ONE_MICROSECOND,
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 0, 0, 0, 500000),
    datetime(2024, 4, 3, 7),
    datetime(2024, 5, 1, 12),
    datetime(2024, 6, 1),
    datetime(2024, 6, 1) + ONE_MICROSECOND,
    datetime(2024, 7, 1),
    datetime(2024, 7, 2, 7),
    datetime(2024, 7, 9, 7),
]
FILES = [
    f"raw/tracks/tracks_2024{month:02d}{day:02d}_070000.jsonl"
    for month in (6, 7)
    for day in range(1, 8)
]


class _EdgeCaseGenerator(random.Random):
    def usually(self, common_values, rare_values, rare_probability=0.12):
        return (
            self.choice(rare_values)
            if self.random() < rare_probability
            else self.choice(common_values)
        )

    def artists(self):
        pool_start = self.randrange(len(ARTIST_IDS)) // 6 * 6
        pool = ARTIST_IDS[pool_start : pool_start + 6]
        credits = [
            {
                "id": self.usually(pool, [None], 0.08),
                "name": self.usually(["R", "R2"], NAMES),
            }
            for _ in range(self.choice([0, 1, 2, 3, 5]))
        ]
        return self.usually(
            [[self.usually([credit], [None], 0.06) for credit in credits]], [None], 0.05
        )

    def album(self):
        return {
            "id": self.usually(["a1"], [*ALBUM_IDS, None], 0.3),
            "name": self.usually(["First", "Second"], NAMES),
            "release_date": self.usually(["2024-01-05"], DATES, 0.2),
            "album_type": self.usually(
                ["album"], ["single", "ALBUM", "compilation", "", "t" * 51, None], 0.3
            ),
        }

    def record(self):
        return {
            "id": self.usually(TRACK_IDS, [None, "x" * 33, "new1", "new2"], 0.08),
            "name": self.usually(["One"], NAMES),
            "duration_ms": self.usually(
                [1000], [None, 0, 3000, 3001, 5001, -1000, 2**31 - 1, -(2**31)], 0.2
            ),
            "explicit": self.usually([False], [True, None]),
            "popularity": self.usually([5, 5, 6], [None, 0, 100, 2**31 - 1, -(2**31)]),
            "preview_url": self.usually([None, ""], ["u1", "u2", "u3"]),
            "album": self.usually([self.album()], [None], 0.04),
            "artists": self.usually(
                [[{"id": "r1", "name": "R"}]], [self.artists()], 0.4
            ),
        }

    def mistyped(self, value):
        """Return ``value`` with some fields randomly dropped, renamed or replaced by values of other types."""
        if self.random() < 0.025:
            return self.choice(EDGE_CASE_JSON_VALUES)
        if isinstance(value, list):
            return [self.mistyped(element) for element in value]
        if isinstance(value, dict):
            return {
                self.usually([key], [key.upper()], 0.02): self.mistyped(v)
                for key, v in value.items()
            }
        return value

    def text(self, value):
        return json.dumps(
            self.mistyped(value),
            ensure_ascii=self.random() < 0.5,
            indent=self.usually([None], [1]),
        )

    def payload(self):
        extra_fields = {
            "disc_number": self.usually([1, 2], EDGE_CASE_JSON_VALUES, 0.4),
            "track_number": 3,
            'a.b "1": [': [[1, None], {}],
        }
        return self.usually(
            [self.text({**self.record(), **extra_fields})], NON_OBJECT_JSON, 0.04
        )

    def version(self, track_sk):
        record = self.record()
        album = record["album"] or {}
        artist = (record["artists"] or [None])[0] or {}
        tracked_fields = {
            "track_name": record["name"],
            "duration_ms": record["duration_ms"],
            "is_explicit": record["explicit"],
            "popularity": record["popularity"],
            "preview_url": record["preview_url"],
            "album_id": album.get("id"),
            "primary_artist_id": artist.get("id"),
        }
        hash_input = "||".join(
            "" if v is None else v if isinstance(v, str) else json.dumps(v)
            for v in tracked_fields.values()
        )
        return {
            **tracked_fields,
            "track_sk": track_sk,
            "track_id": self.usually(TRACK_IDS, [f"old{track_sk}"]),
            "album_name": album.get("name"),
            "album_release_date": self.choice(
                [date(2024, 1, 5), date(2024, 2, 1), date(1, 1, 1), None]
            ),
            "album_type": album.get("album_type"),
            "primary_artist_name": artist.get("name"),
            "all_artist_ids": self.choice(
                [["r1"], ["r1", "r2", "r1"], ["r3", None], [], None]
            ),
            "all_artist_names": self.choice([["R"], [], None]),
            "row_hash": self.usually(
                [hashlib.md5(hash_input.encode()).hexdigest()], ["wrong", ""]
            ),
            EFFECTIVE_START: self.choice(TIMESTAMPS[:-2]),
            END: self.usually(TIMESTAMPS, [None], 0.25),
            CURRENT_FLAG: self.random() < 0.35,
            VERSION_NUMBER: self.choice([1, 2, 3, 0, None]),
            "created_at": self.choice([TIMESTAMPS[0], None]),
            "updated_at": self.choice([TIMESTAMPS[1], None]),
        }

    def responses(self, count, body_factory, run_timestamps):
        return [
            {
                "response_id": response_id,
                "run_at": self.choice(run_timestamps),
                "album_id": self.choice(ALBUM_IDS),
                "http_status": self.usually([200], [429, None]),
                "body": self.usually(
                    [self.text(body_factory())],
                    [None, "", "{}", *NON_OBJECT_JSON, *MALFORMED_JSON],
                ),
            }
            for response_id in self.sample(range(1000), count)
        ]

    def release_page(self):
        albums = [
            {**self.album(), "id": self.choice(ALBUM_IDS)}
            for _ in range(self.randrange(5))
        ]
        return {"albums": {"items": albums}}

    def track_page(self):
        tracks = [self.record() for _ in range(self.randrange(5))]
        for track in tracks[1:]:
            del track["album"], track["popularity"]
        total = self.usually([len(tracks)], [9, "9", 0], 0.4)
        return {"items": tracks, "total": total, "next": self.choice(["n", None])}

    def recheck_pages(self):
        rows = []
        for run_at in [
            *TIMESTAMPS[-5:-1],
            *(datetime(2024, 12, day) for day in (1, 8, 15, 22)),
        ]:
            for album_id in sorted(set(ALBUM_IDS)):
                tracks = [self.record() for _ in range(self.randrange(14))]
                page_size = self.randrange(3, 9)
                offsets = list(range(0, len(tracks) + 1, page_size))
                for offset in offsets + self.sample(offsets, self.randrange(2)):
                    total = self.usually(
                        [len(tracks), str(len(tracks))], [None, 99], 0.04
                    )
                    requested_offset = self.usually([offset], [1], 0.03)
                    response = {
                        "run_at": run_at,
                        "album_id": album_id,
                        "page_offset": requested_offset,
                    }
                    body = self.text(
                        {"items": tracks[offset : offset + page_size], "total": total}
                    )
                    rows.append(
                        {
                            **response,
                            "http_status": self.usually([200], [500], 0.05),
                            "body": body,
                        }
                    )
        return [
            {"response_id": response_id, **row} for response_id, row in enumerate(rows)
        ]

    def landed_lines(self):
        lines_by_path = {
            path: [self.usually([self.payload()], BLANK_LINES) for _ in range(25)]
            for path in FILES[:-2]
        }
        for path, line in zip(FILES[5:8], self.sample(MALFORMED_JSON, 3)):
            lines_by_path[path] += [line, line]
        lines_by_path[FILES[-2]] = [*reversed(lines_by_path[FILES[0]]), ""]
        lines_by_path[FILES[-1]] = BLANK_LINES
        rows = []
        for path, texts in lines_by_path.items():
            landed_at = self.choice(TIMESTAMPS)
            rows += [
                {
                    "file_path": path,
                    "line_pos": 3 * n,
                    "line_text": text,
                    "landed_at": landed_at - ONE_MICROSECOND * (n % 2),
                }
                for n, text in enumerate(texts)
            ]
        return rows


def generate_edge_case_tables(seed):
    """Generate rows for every exported table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    staging_rows = [
        {
            "raw_track_data": generator.usually(
                [generator.payload()], [None, *BLANK_LINES, *MALFORMED_JSON], 0.08
            ),
            "file_path": generator.choice(FILES[2:10]),
            "loaded_at": generator.choice(TIMESTAMPS[:-1]),
        }
        for _ in range(130)
    ]
    return {
        "track_records": [
            {
                "record_no": record_no,
                "run_at": generator.choice(TIMESTAMPS),
                **generator.record(),
            }
            for record_no in generator.sample(range(-50, 5000), 400)
        ],
        "tracks_staging": staging_rows + staging_rows[:20],
        "landed_lines": generator.landed_lines(),
        "track_dim": [
            generator.version(track_sk)
            for track_sk in generator.sample(range(-5, 500), 130)
        ],
        "release_pages": generator.responses(
            36, generator.release_page, TIMESTAMPS[2:]
        ),
        "album_details": generator.responses(
            170,
            lambda: {**generator.album(), "popularity": generator.choice([5, 6])},
            TIMESTAMPS[3:],
        ),
        "album_track_pages": generator.responses(
            170, generator.track_page, TIMESTAMPS[3:]
        ),
        "load_log": [
            {
                "file_path": generator.choice([*FILES[:-3], "raw/tracks/gone.jsonl"]),
                "step_name": generator.choice(["land", "copy", "merge", "MERGE"]),
                "outcome": generator.choice(["ok", "failed"]),
                "logged_at": generator.choice(TIMESTAMPS[6:9]),
            }
            for _ in range(45)
        ],
        "events": [
            {
                "event_id": generator.randrange(4),
                "ts": generator.choice([*TIMESTAMPS, None]),
                "user_id": generator.choice(
                    [1, 1, 1, 2, 3, generator.randrange(30), None]
                ),
                "event_type": generator.usually(["view"], ["click", "", None], 0.3),
                "props": generator.usually(
                    ['{"k": 7}'],
                    [
                        None,
                        *MALFORMED_JSON,
                        *(json.dumps({"k": v}) for v in EDGE_CASE_JSON_VALUES),
                    ],
                    0.4,
                ),
            }
            for _ in range(200)
        ],
        "album_recheck_pages": generator.recheck_pages(),
    }
