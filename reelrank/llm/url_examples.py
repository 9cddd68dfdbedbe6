"""A small labelled URL dataset for teams that have no training data of their own yet.

The URLs are synthetic: words typical of unwanted and ordinary sites, on reserved example domains.
"""

import json
import random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.urls import ALLOW, BLOCK

UNWANTED_WORDS = """
    ads adserver adult banner bets betting bonus casino cheap clickbait counterfeit crack escort
    free gamble jackpot keygen linkfarm lottery malware payday phishing pills poker popup porn prize
    replica roulette scam slots spam torrent track tracker viagra warez win xxx
""".split()

ORDINARY_WORDS = """
    about archive article atlas books city community cooking docs education energy film forum garden
    guide health history journal kitchen library manual museum music nature news research review
    school science sport story theatre travel university weather wiki
""".split()

SUBDOMAINS = ["", "blog.", "m.", "shop.", "www."]
DOMAINS = ["example.com", "example.net", "example.org"]
SECTIONS = ["", "de/", "en/", "es/", "fr/", "it/"]
URL_SUFFIXES = ["", ".html", ".php", "/"]


def generate_starter_examples(spark: SparkSession, n_rows: int = 3000) -> DataFrame:
    """Generate ``url, verdict`` rows, one third blocked. The classes differ only in vocabulary."""
    rng = random.Random(1)

    def sample_benign_word() -> str:
        random_word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return rng.choice([random_word, rng.choice(ORDINARY_WORDS)])

    def generate_example(verdict: str) -> dict[str, str]:
        host_words = [sample_benign_word() for _ in range(rng.randint(1, 2))]
        path_words = [sample_benign_word() for _ in range(rng.randint(0, 2))]
        if verdict == BLOCK:
            target_words = rng.choice([host_words, host_words, path_words])
            target_words[:1] = rng.sample(UNWANTED_WORDS, rng.randint(1, 2))
            rng.shuffle(target_words)
        host = f"{rng.choice(SUBDOMAINS)}{'-'.join(host_words)}.{rng.choice(DOMAINS)}"
        slug = "-".join([*path_words, str(rng.randrange(10 ** rng.randint(1, 6)))])
        path = f"/{rng.choice(SECTIONS)}{slug}{rng.choice(URL_SUFFIXES)}"
        return {"url": f"https://{host}{path}", "verdict": verdict}

    rows_json = json.dumps(
        [generate_example(ALLOW if n % 3 else BLOCK) for n in range(n_rows)]
    )
    examples = F.from_json(
        F.lit(rows_json), "ARRAY<STRUCT<url: STRING, verdict: STRING>>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(examples))
