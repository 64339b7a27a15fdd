"""Small English word lists for consumer product reviews, for getting started before you write your own.

Use ``word_list_coverage``, ``learn_lexicon_candidates``, ``suggest_aspect_keywords`` and
``uncovered_complaints`` to find entries to add.
"""

from __future__ import annotations

from earshot.functions.sentiment import MODIFIERS

# Opinion words by valence.
_WORDS_BY_VALENCE = {
    3.0: """adore amazing awesome best brilliant delighted excellent exceptional fantastic flawless great love loved
        loves magnificent outstanding perfect perfectly superb terrific thrilled wonderful""",
    2.0: """beautiful beautifully comfortable comfy cosy cozy dependable durable easy enjoy enjoyed favorite favourite
        friendly glad good happy helpful impressed impressive lovely nice pleased recommend recommended reliable
        satisfied sturdy :) :-) :d""",
    1.0: "affordable bargain better convenient decent fair fine handy ok okay reasonable smooth solid useful worth",
    -1.0: "awkward bulky confusing difficult expensive fiddly issue issues mediocre meh noisy pricey slow stiff",
    -2.0: """annoying avoid bad broke broken cracked damaged defective disappointed disappointing disappointment fail
        failed faulty flimsy frustrating hurt hurts leaked leaks leaky overpriced painful poor poorly problem problems
        regret ripped rude shoddy torn uncomfortable unhappy unreliable waste worse wrong :( :-(""",
    -3.0: """appalling awful dangerous disaster dreadful furious garbage hate hated horrible junk rubbish scam terrible
        unacceptable unusable useless worst worthless""",
}

# Keywords by theme category and by aspect. They also match as substrings of longer words.
_THEME_KEYWORDS = {
    "Build": "quality, material, stitch, seam, zip, sturdy, flimsy, durab",
    "Feel": "comfort, soft, warm, lightweight, heavy, padding",
    "Fit": "size, sizing, snug, tight, loose, narrow",
    "Money": "price, value, money, expensive, bargain, discount",
    "Ordering": "deliver, shipping, packag, refund, warranty, customer service",
    "Use": "easy, instructions, set up, battery, clean, storage",
}
_ASPECT_KEYWORDS = {
    "build": "quality, material, stitch, well made, workmanship",
    "comfort": "comfort, comfy, padding, blister, chafe",
    "delivery": "deliver, shipping, arrived, courier, packag",
    "ease of use": "easy to, hard to, instructions, set up, intuitive",
    "fit": "size, sizing, fits, snug, too tight, too loose",
    "lifespan": "durab, lasted, wore out, fell apart, held up",
    "looks": "color, colour, design, stylish, looks",
    "price": "price, value, money, expensive, cost",
    "service": "customer service, support, refund, warranty, replacement",
    "weight": "weight, heavy, bulky",
}

# Each pain point's regex pattern and recommended action.
_PAIN_POINTS = {
    "breaks early": (
        r"broke|cracked|snapped|(fell|came|falling)\s+apart|stopped\s+working",
        "Trace the failures to parts and batches, and offer a replacement",
    ),
    "wears out": (
        r"(wore|worn)\s+(out|through)|frayed|ripped|peeling",
        "Review materials with the supplier",
    ),
    "leaks": (
        r"leak(s|ed|ing|y)|soaked\s+through",
        "Retest the seals and correct any waterproofing claim",
    ),
    "does not fit": (
        r"(too|runs?)\s+(small|big|large|tight|narrow|loose)|wrong\s+size",
        "Correct the size guide and make exchanges free",
    ),
    "hurts to use": (
        r"uncomfortable|blisters?|painful|chaf(es|ed|ing)",
        "Run a wear trial and publish fitting advice",
    ),
    "costs too much": (
        r"overpriced|too\s+expensive|not\s+worth|waste\s+of\s+money",
        "Compare the price with rivals and say what it buys",
    ),
    "delivery trouble": (
        r"arrived\s+(late|damaged|broken)|never\s+arrived|missing\s+parts?",
        "Audit the carrier and the packing",
    ),
    "no help": (
        r"no\s+(reply|response|refund)|(rude|unhelpful)\s+(staff|support)|never\s+heard\s+back",
        "Contact these customers and track reply times",
    ),
}

_BASE_STOP_WORDS = """about after again all also and any are because been before being between both but can could did
    does each for from had has have her here him his how into its just more most nor not now off once only other our
    out over own same she should some such than that the their them then there these they this those through too
    under until very was were what when where which while who why will with would you your"""
_REVIEW_STOP_WORDS = (
    "bought buy get got item one ordered product really review thing use used"
)

# The rows of each word list, matching the schemas in ``schemas.WORD_LISTS``.
WORD_LISTS = {
    "lexicon": [
        *[
            (word, "word", valence)
            for valence, words in _WORDS_BY_VALENCE.items()
            for word in words.split()
        ],
        *[(word, *entry) for word, entry in MODIFIERS.items()],
    ],
    "theme_keywords": [
        (word, category)
        for category, words in _THEME_KEYWORDS.items()
        for word in words.split(", ")
    ],
    "aspect_keywords": [
        (aspect, word)
        for aspect, words in _ASPECT_KEYWORDS.items()
        for word in words.split(", ")
    ],
    "pain_patterns": [(name, pattern) for name, (pattern, _) in _PAIN_POINTS.items()],
    "pain_actions": [(name, action) for name, (_, action) in _PAIN_POINTS.items()],
    "stop_words": [
        *[(word, "base") for word in _BASE_STOP_WORDS.split()],
        *[(word, "custom") for word in _REVIEW_STOP_WORDS.split()],
    ],
}
