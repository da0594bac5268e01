"""Operations for preparing training text: deduplication, extraction, scoring, mixing and tokenizing."""
