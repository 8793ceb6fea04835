"""DataFrame operators: checks, audit, code dictionaries, cleaning, reports and analyses."""
