"""Default keyword lists, used when the data directory has no ``keyword_rules`` table.

Order matters: earlier labels take precedence. Keywords are plain lowercase substrings.
"""

# Country assigned to an article at ingestion, based on the first matching rule.
FEED_COUNTRY = {
    "Pakistan": ["pakistan"],
    "India": ["india"],
    "China": ["china"],
    "Turkey": ["turkey"],
    "Iran": ["iran"],
    "Israel": ["israel"],
    "Palestine": ["gaza", "palestine"],
    "Ukraine": ["ukraine"],
    "Russia": ["russia"],
    "Syria": ["syria"],
    "United States": ["usa", "united states", "america", "washington"],
}

# Topics, scored by how many of their keywords an article mentions.
CATEGORY = {
    "geopolitics": [
        "war",
        "election",
        "government",
        "china",
        "russia",
        "gaza",
        "ukraine",
        "minister",
        "border",
    ],
    "technology": [
        "ai",
        "technology",
        "software",
        "data",
        "app",
        "cyber",
        "chip",
        "robot",
    ],
    "weather": [
        "weather",
        "rain",
        "storm",
        "flood",
        "climate",
        "temperature",
        "forecast",
    ],
    "business": [
        "market",
        "stock",
        "economy",
        "finance",
        "bank",
        "inflation",
        "business",
        "trade",
    ],
    "health": ["health", "doctor", "covid", "vaccine", "disease", "hospital"],
    "sports": ["cricket", "football", "match", "team", "player", "tournament"],
    "entertainment": ["movie", "film", "music", "actor", "celebrity"],
}

# Countries, scored in the same way by their places, parties and leaders.
TEXT_COUNTRY = {
    "Pakistan": [
        "pakistan",
        "pakistani",
        "islamabad",
        "lahore",
        "karachi",
        "peshawar",
        "quetta",
        "punjab",
        "sindh",
        "kpk",
        "balochistan",
        "pti",
        "pml-n",
        "ppp",
        "imran khan",
        "shehbaz",
        "bilawal",
    ],
    "India": ["india", "indian", "delhi", "mumbai", "modi", "bjp"],
    "United States": [
        "united states",
        "america",
        "american",
        "washington",
        "trump",
        "biden",
    ],
    "United Kingdom": ["united kingdom", "britain", "british", "london"],
    "China": ["china", "chinese", "beijing"],
    "Russia": ["russia", "russian", "moscow"],
    "Ukraine": ["ukraine", "ukrainian", "kyiv"],
    "Iran": ["iran", "iranian", "tehran"],
    "Israel": ["israel", "israeli", "tel aviv"],
    "Gaza": ["gaza", "hamas", "palestine", "palestinian"],
}

RULE_SETS = {
    "feed_country": FEED_COUNTRY,
    "category": CATEGORY,
    "text_country": TEXT_COUNTRY,
}
