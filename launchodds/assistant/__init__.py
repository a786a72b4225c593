"""Question-answering assistant that grounds answers to free-text questions in catalogue statistics."""
