"""Jobs that turn raw text, chats and vectors into training data."""
