"""Stop words, whose frequency distinguishes natural prose from lists, labels and noise."""

# The most common articles, prepositions, conjunctions, pronouns and auxiliary verbs in each language.
_BY_LANGUAGE = {
    "English": "a an and are as at be been but by for from had has have he his i if in is it its not of on or she "
    "that the their they this to was we were which will with you",
    "French": "à au aux avec ce dans de des du elle en est et il ils je la le les mais ne nous ou par pas plus pour "
    "que qui sa se son sont sur un une vous",
    "German": "aber als am an auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im in "
    "ist mit nach nicht sich sie sind und von war wie wird zu",
    "Spanish": "a al como con de del el en es esta este ha la las le lo los más no o para pero por que se si son su "
    "sus un una y",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
