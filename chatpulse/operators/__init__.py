"""DataFrame operators: splits, ranks, vocabularies, the recurrent network, scoring, training, pages, chat, search."""
