"""DataFrame-to-DataFrame operators: categorisation, dictionary, marts and analyses."""
