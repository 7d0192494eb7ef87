"""Jobs that turn raw web and chat text into training data for language models."""
