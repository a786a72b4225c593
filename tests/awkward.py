"""Schema-valid input tables full of edge cases. All games, questions and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta

NAN = float("nan")
NUM_GAMES = 900
_START = datetime(2025, 3, 11)

NAMES = [None, "", "Qx", "Ink", "INK", "Inkwell", "Inkwell II", " Inkwell "]
NAMES += ["Éclat Ферма 🎲", 'The "Last" Kiln', "It's 100%"]
DATES = [
    None,
    "",
    "Coming soon",
    "2024",
    "2023-02-30",
    " 2020-01-01",
    "2020-1-1",
    "2020-01-01\n",
    "0000-01-01",
]
PRICES = [None, NAN, -1.0, 0.0, 0.0, 0.99, 4.99, 14.99, 14.995, 15.0]
PRICES += [49.99, 50.0, 84.99, 85.0, 100.0, 200.0, 201.0, 1e4]
COUNTS = [(None, None), (None, 70), (70, None), (0, 0)]
COUNTS += [(40, 10), (40, 9), (39, 11), (1, 0), (9, 1), (900, 100), (5, 995)]
OWNERS = [
    None,
    "0",
    "7500",
    "0 - 20000",
    "20,000 - 50,000",
    "hidden",
    "1 - 2 - 3",
    "10-20",
    "",
]
MALFORMED_LISTS = [
    None,
    "",
    "[]",
    "Indie",
    "['Indie'",
    "['Indie'] and more",
    "[1, 2]",
    "['A' 'B']",
    "{'Indie': 3}",
]
MALFORMED_TAGS = [
    None,
    "[]",
    "{}",
    "['Solo', 'Calm']",
    "{'Solo': 3, 'Ca",
    "{'Solo': many}",
]
COMPANIES = [
    "",
    "Unknown",
    "hot shop",
    "Hot Shop ",
    'O\'Neil, "Big" [Ltd]',
    "Back\\Slash",
]
COMPANIES += map("Maker {}".format, range(40))
GENRES = ["Action", "action", "RPG", "Free To Play", "Builder's Tools"]
GENRES += ["Co-Op", "Logic & Riddles", "Early Access", "v2.5"]
CATEGORIES = [
    "Team-Up",
    "Team Up",
    "Collector's Cards",
    "Cloud `Saves`",
    *map("Category {}".format, range(14)),
]
TAGS = [
    "Bash 'Em All",
    "Choices: 12",
    "{Braces}",
    "Ünïcode",
    *map("Tag {}".format, range(22)),
]

QUESTIONS = [
    None,
    "",
    "ink",
    " INKWELL?!\n",
    "nkwe",
    "qx",
    "is inkwell",
    'Tell me about "nothing at all" or "éclat ферма" or \'Inkwell II\'',
    'what about "  ink\t"',
    "I liked Inkwell   II a lot, honestly",
    "any numbers for Game 12?!",
    "how about Game 7 ?",
    "one two three for a b c d e f g h i j",
    "100%",
    "top 3",
    "TOP\n0 games",
    "top 007 indie rpg games of 2021",
    "top 99999999999999999999",
    "stop, 250 titles please",
    "best paid action games from 2019, not 2020",
    "list free to play and early access and horror mmo",
    "give me a free game of 1980",
    "recommend premium games x2021 20211",
    "Which genre, price and studio suit linux in any language or category?",
    "what is the trend",
    "when was 2021 released",
    "the year 1999",
    "how many features matter to the model",
    "do more tags help",
]


def _random_list_literal(
    rng: random.Random,
    choices: list[str],
    max_size: int,
    required: tuple[str, ...] = (),
) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_LISTS)
    return repr([*required, *rng.choices(choices, k=rng.randint(0, max_size))])


def _random_crawl_values(rng: random.Random, index: int) -> dict:
    positive, negative = (
        rng.choice(COUNTS)
        if rng.random() < 0.6
        else (rng.randint(0, 700), rng.randint(0, 150))
    )
    year = rng.choice([2012, 2017, 2019, 2020, 2022, 2022, 2023])
    release_date = rng.choice(
        ["2021-06-01", f"{year}-{rng.randint(1, 12):02d}-{rng.choice([1, 28]):02d}"]
    )
    return {
        "name": rng.choice(NAMES) if rng.random() < 0.3 else f"Game {index}",
        "release_date": rng.choice(DATES) if rng.random() < 0.1 else release_date,
        "price": rng.choice(PRICES),
        "developers": _random_list_literal(
            rng, COMPANIES, 2, ("Hot Shop",) if rng.random() < 0.4 else ()
        ),
        "publishers": _random_list_literal(rng, COMPANIES, 2),
        "genres": _random_list_literal(
            rng, GENRES, 4, ("Indie",) if rng.random() < 0.8 else ()
        ),
        "positive": positive,
        "negative": negative,
    }


def _random_game(rng: random.Random, index: int) -> dict:
    tags = {tag: rng.randint(0, 3) for tag in rng.sample(TAGS, rng.randint(1, 13))}
    return {
        "appid": 7 * index - 20,
        **_random_crawl_values(rng, index),
        **{
            platform: rng.choice([True, True, False, None])
            for platform in ("windows", "mac", "linux")
        },
        **{
            name: rng.choice([None, 0, 0, 3, 80])
            for name in ("metacritic_score", "dlc_count", "num_reviews_total")
        },
        "required_age": rng.choice([None, 0, 13, 17, 18]),
        "achievements": rng.choice([None, 0, 1, 5, 12, 30, 5000 * (index % 9 == 0)]),
        "peak_ccu": rng.choice([None, -5, -1, 0, 4, 90_000]),
        "short_description": rng.choice(
            [None, "", " ", "🎲" * rng.randint(1, 90), "a\r\nb" * rng.randint(1, 60)]
        ),
        "website": rng.choice([None, "", " ", "https://shop.example/"]),
        "estimated_owners": rng.choice(OWNERS),
        "categories": _random_list_literal(rng, CATEGORIES, 5),
        "supported_languages": _random_list_literal(
            rng, ["English", "Deutsch, Schweiz", "日本語"], 13
        ),
        "full_audio_languages": "[]",
        "tags": rng.choice(MALFORMED_TAGS) if rng.random() < 0.2 else repr(tags),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return _START + timedelta(
        hours=12 * rng.randint(0, 9), microseconds=-rng.randint(0, 1)
    )


def _random_view(rng: random.Random, view_id: int) -> dict:
    genres = [None, "Opera", "Indie", "Rpg", "ACTION", "Free To Play"]
    genres += ["Builder'S Tools", "Co-Op", "Co Op", "Early Access"]
    return {
        "view_id": view_id,
        "opened_at": _random_timestamp(rng),
        "year_from": rng.choice([None, 1, 1, 2021, 2030]),
        "year_to": rng.choice([None, None, None, 2021, 1990]),
        "price_filter": rng.choice(
            [
                None,
                "all",
                "FREE",
                "free",
                "paid",
                "paid",
                "budget",
                "mid",
                "premium",
                "aaa",
            ]
        ),
        "selected_genres": rng.choice(
            [None, genres, *[rng.choices(genres, k=size) for size in range(5)]]
        ),
        "success_filter": rng.choice(
            [None, "all", "both", "successful", "unsuccessful"]
        ),
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    int_columns = (
        "required_age",
        "achievements",
        "supported_language_count",
        "full_audio_language_count",
        "tag_count",
    )
    return {
        "request_id": request_id,
        "submitted_at": _random_timestamp(rng),
        "preset": rng.choice([None, "debut", "small_gem", "retired"]),
        "price": rng.choice(PRICES),
        "release_year": rng.choice([None, 2009, 2010, 2026, 2027]),
        "developer_historical_success": rng.choice(
            [None, NAN, -0.1, 0.0, 0.5, 1.0, 1.1]
        ),
        "selected_genres": rng.choice(
            [None, [], ["indie"], ["INDIE"], [None, "rpg"], ["rpg", "rpg", "indie"]]
        ),
        **{name: rng.choice([None, -1, 0, 1, 20, 21, 50, 501]) for name in int_columns},
        **{
            platform: rng.choice([True, False, None])
            for platform in ("windows", "mac", "linux")
        },
    }


def _build_metric_files() -> list[dict]:
    best = {
        "best_roc_auc": 0.9,
        "best_params": {"n_estimators": 150, "max_depth": 4, "learning_rate": 5e-2},
    }
    boosting_csv = "fold,leafwise_roc_auc,depthwise_roc_auc,depthwise_f1\r\n1,0.7,0.7,\r\n2,0.9,9e-1,0.5\r\n"
    partial_json = json.dumps({"full_metrics": {"f1_mean": 0.3}}, indent=1)
    runs = [
        {
            "forest.csv": "fold,roc_auc,f1\n1,0.8,n/a\n",
            "boosting.csv": boosting_csv,
            "tuning.json": json.dumps(best),
        },
        {
            "forest.csv": "fold,roc_auc\n",
            "neural.csv": "",
            "stacking.csv": None,
            "tuning.json": json.dumps(best)[:-1],
        },
        {"neural.csv": "fold,f1\n1,NaN\n\n2,0.4", "tuning.json": partial_json},
        {
            "boosting.csv": "fold,depthwise_roc_auc\n1,0\n",
            "tuning.json": json.dumps(best | {"full_metrics": None}),
        },
        {
            "stacking.csv": "fold,ensemble_roc_auc,forest_roc_auc\n,,\n",
            "tuning.json": "{} {}",
        },
        {"notes.txt": "fold,roc_auc\n1,0.99\n", "tuning.json": "[1]"},
        {
            "tuning.json": json.dumps(
                {"best_roc_auc": 0.8, "best_params": {"max_depth": 3}}
            )
        },
    ]
    return [
        {"run_id": run_id, "file_name": name, "body": body}
        for run_id, files in enumerate(runs)
        for name, body in files.items()
    ]


# Candidate split thresholds for each model feature.
MODEL_SPLITS = {
    "price": (0.99, 15.0, 50.0),
    "price_tier": (2.0,),
    "tag_count": (1.0, 6.5),
    "release_year": (2021.0,),
    "developer_historical_success": (0.3, 0.5),
    "genre_rpg": (0.5,),
    "cat_team_up": (0.5,),
    "tag_bash_em_all": (),
}


def _random_model_nodes(rng: random.Random) -> list[dict]:
    nodes = []

    def build_subtree(tree_id: int, depth: int) -> dict:
        node = {"node_id": 1000 - len(nodes), "tree_id": tree_id}
        nodes.append(node)
        if depth == 0:
            node.update(
                leaf_value=rng.uniform(-1.1, 0.7), cover=float(rng.randint(1, 500))
            )
            return node
        feature = rng.choice(
            [name for name, thresholds in MODEL_SPLITS.items() for _ in thresholds]
        )
        left = build_subtree(tree_id, depth - 1)
        right = build_subtree(tree_id, rng.randrange(depth))
        node.update(
            feature=feature,
            threshold=rng.choice(MODEL_SPLITS[feature]),
            cover=left["cover"] + right["cover"],
        )
        node.update(left_id=left["node_id"], right_id=right["node_id"])
        return node

    for tree_id, depth in enumerate([0, 1, 2, 3, 5, 7]):
        build_subtree(tree_id, depth)
    return nodes


def tables() -> dict[str, list[dict]]:
    """Deterministically generate all input tables except the raw catalog files."""
    rng = random.Random(5)
    games = [_random_game(rng, index) for index in range(NUM_GAMES)]
    appids = [game["appid"] for game in games] + list(range(10_000, 10_040))
    updates = [
        {
            "update_id": index,
            "appid": appids[3] if index % 3 == 0 else rng.choice(appids[-150:]),
            "crawled_at": _random_timestamp(rng),
            "listed": rng.random() < 0.8,
            **_random_crawl_values(rng, index),
        }
        for index in range(600)
    ]
    questions = [
        {
            "question_id": index,
            "session_id": rng.choice([None, 1, 2, 3]),
            "asked_at": _random_timestamp(rng),
            "question": text,
        }
        for index, text in enumerate(QUESTIONS * 2 + ["Inkwell", "top 4"] * 30)
    ]
    scores = [
        {
            "appid": appid,
            "fold": 9 if index == 7 else rng.randint(1, 3),
            "score_a": rng.choice([None, NAN, -0.0, 0.0, 0.163, 0.5, 1.0]),
            "score_b": rng.random(),
            "score_c": 0.3 + rng.random() * 1e-7,
        }
        for index, appid in enumerate(appids)
    ]
    return {
        "games": games,
        "game_updates": _with_duplicates(rng, updates),
        "questions": _with_duplicates(rng, questions),
        "dashboard_views": _with_duplicates(
            rng, [_random_view(rng, index) for index in range(250)]
        ),
        "score_requests": _with_duplicates(
            rng, [_random_request(rng, index) for index in range(120)]
        ),
        "holdout_scores": _with_duplicates(rng, scores),
        "metric_files": _build_metric_files(),
        "model_inputs": [
            {
                "feature": feature,
                "feature_order": 20 - 2 * index,
                "default_value": [3.0, None, NAN, 1.0][index % 4],
            }
            for index, feature in enumerate(MODEL_SPLITS)
        ],
        "model_trees": _random_model_nodes(rng),
        "column_roles": [
            {
                "column_name": "price",
                "classification": "MODEL_FEATURE",
                "reason": "Set before launch",
            },
            {"column_name": "positive", "classification": "EXCLUDED"},
            {"column_name": "NAME", "classification": "EXCLUDED"},
        ],
    }
