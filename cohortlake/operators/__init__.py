"""DataFrame operators: keys, vocabulary, population, model mapping, analytics."""
