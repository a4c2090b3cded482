"""Small invented texts for the tests of the training-data operators."""

import random

SYLLABLES = "ra ko mi tel sun dor ve pil ga nor eth qui".split()


def sentence(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choice(SYLLABLES) for _ in range(rnd.randrange(1, 4))) for _ in range(words))


def edited(rnd: random.Random, text: str, words: int) -> str:
    out = text.split(" ")
    for _ in range(words):
        out[rnd.randrange(len(out))] = rnd.choice(SYLLABLES) + "x"
    return " ".join(out)


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] if len(columns) != 1 else r[1] for r in df.select(df.columns[0], *columns).collect()}
