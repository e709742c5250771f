"""Generate a small labeled training set for the PII tagger, for users who have none of their own.

All names, numbers and addresses are synthetic and generated from templates. Non-PII numbers, capitalized
words and salutations are mixed in as negative examples, so that the tagger also learns what not to tag.
"""

import re
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from millrace.frames import create_literal_df

EXAMPLE_SCHEMA = "text string, spans array<struct<start: int, end: int, kind: string>>"

# Common given names in several languages, so that the tagger can recognize a name without a preceding title.
GIVEN_NAMES = """
    Ahmed Alex Ali Amanda Ana Andrew Anna Antonio Barbara Brian Carlos Carmen Charles Chen Claire Daniel David Elena
    Elizabeth Emily Emma Fatima George Hannah Hans Helen Ivan James Jane Jean Jennifer Jessica John Jose Joseph Juan
    Julia Karen Kevin Laura Linda Lisa Luis Maria Marie Mary Matthew Michael Mohammed Nancy Olga Olivia Patricia Paul
    Peter Pierre Priya Rachel Raj Richard Robert Sandra Sarah Sofia Stefan Steven Susan Thomas Wei William Yuki
""".split()
# Template placeholders: # is a digit, % a number up to 255, ~ a word, ^ a capitalized word and * a given name.
PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.net",
        "^_~@~-~.co.uk",
        "~##@~.de",
        "~+~@~.io",
        "AB.##@MAIL#.EXAMPLE",
    ),
    "ip": ("%.%.%.%", "10.#.#.%"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        *(
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "### ### ####",
            "0## #### ####",
            "0#### ######",
        ),
        *("0# ## ## ## ##", "+# (###) ###-####", "+## ## #### ####", "+###########"),
    ),
    "ssn": ("###-##-####",),
    "name": ("^ ^", "* ^", "^", "*"),
    "full name": ("* ^",),
    "address": tuple(
        f"{number} ^ {street_type}"
        for number in ("#", "##", "###", "####")
        for street_type in "Street Street Avenue Road Lane Drive Boulevard Court St Ave".split()
    ),
}
# Text that may directly precede each PII kind.
CONTEXT_PREFIXES = {
    "email": ("", "", "", "write to ", "Email: "),
    "ip": ("", "", "", "host ", "IP: "),
    "card": ("", "", "", "card ", "paid with "),
    "phone": ("", "", "call ", "on ", "at ", "Phone: ", "Tel. "),
    "ssn": ("", "SSN: ", "number "),
    "name": (
        "Mr ",
        "Mr. ",
        "Mrs ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Dr ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
    ),
    "full name": ("", "", "", "", "by ", "with ", "Contact ", "Regards, "),
    "address": ("", "at ", "Address: "),
}
NON_PII_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "######",
        "########",
        "#.#",
        "#.##",
        "#.#.#",
        "##.#.###",
        "$###.##",
        "#,###",
    ),
    *(
        "19##-20##",
        "20##-##-##",
        "##/##/####",
        "##:##",
        "(####)",
        "(#)",
        "+#",
        "+##",
        "###-###",
        "#### ####",
        "## ^",
    ),
    *(
        "^. ^",
        "^. ^ ^",
        "^: ^",
        "~. ^ ^",
        "^. ^. ^",
        "by ^ ^",
        "with ^ ^",
        "in ^ ^",
        "# ^ 20##",
        "## ^ ^",
    ),
    *(
        "^ ^",
        "^ ^ ^",
        "^, ^",
        "^ #.#",
        "NASA",
        "UN-HQ",
        "~-~",
        "~#",
        "#a#f##c#e####b#d",
        "~.com",
        "https://~.org/~/##",
    ),
    *(
        "@~",
        "the name is ~",
        "is ^",
        "dear ~",
        "the street",
        "a road to ^",
        "call ^",
        "number #",
        "Name ~",
        "ID#X##Y",
    ),
    *(
        "ISBN 978-#-##-######-#",
        "ISBN #-###-#####-#",
        "978-#-####-####-#",
        "ISBN 978##########",
        "order ###-#######",
    ),
    *(
        f"Dear {recipient}"
        for recipient in "Customer Sir Madam Team Colleagues Members Reader Friends All".split()
    ),
)
FILLER_WORDS = (
    "the of and to in a is that for it with as was on at by this from are be or".split()
)


def generate_training_examples(
    spark: SparkSession, count: int = 3000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic lines of ``text``, each labeled with its PII ``spans``."""
    rng = Random(seed)
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] in "#%":
            return str(rng.randrange(10 if match[0] == "#" else 256))
        if match[0] == "*":
            return rng.choice(GIVEN_NAMES)
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))
        return word.capitalize() if match[0] == "^" else word

    def render_random_template(templates: tuple[str, ...]) -> str:
        return re.sub(r"[#%~^*]", fill_placeholder, rng.choice(templates))

    text, spans = "", []
    for segment_type in rng.choices(
        ["personal", "harmless", "word"], [2, 3, 8], k=rng.randint(1, 16)
    ):
        if segment_type == "personal":
            kind = rng.choice([*PII_TEMPLATES, "full name", "full name", "phone"])
            text += rng.choice(CONTEXT_PREFIXES[kind])
            value = render_random_template(PII_TEMPLATES[kind])
            spans.append(
                {
                    "start": len(text),
                    "end": len(text) + len(value),
                    "kind": kind.removeprefix("full "),
                }
            )
            text += value
        else:
            text += render_random_template(
                NON_PII_TEMPLATES
                if segment_type == "harmless"
                else ("~", "~", "^", rng.choice(FILLER_WORDS))
            )
        text += rng.choices([" ", ", ", ". ", "! ", " | "], [24, 3, 3, 1, 1])[0]
    return text.rstrip(), spans
