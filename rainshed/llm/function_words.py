"""Stop words: common function words that are frequent in prose but rare in navigation menus."""

_BY_LANGUAGE = {
    "de": """aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer es für hat ich im in
        ist mit nach nicht oder sich sie sind um und von war wie wir wird zu zum""",
    "en": """a an and are as at be been but by for from had has have he her his i if in is it its not of on or
        she so that the their there they this to was we were which will with would you""",
    "es": "a al como con de del el en es ha la las le lo los más no o para pero por que se su sus un una y",
    "fr": """à au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas plus pour que qui
        se son sur un une vous""",
}
STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
