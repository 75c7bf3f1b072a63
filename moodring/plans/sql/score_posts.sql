SELECT post_id, lang, n_words, n_positive_words AS n_positive, n_negative_words AS n_negative, score, label
FROM scored
