"""Reports on the books in the exchange, launched or not, before anything is stored."""
