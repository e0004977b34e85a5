"""Extract article text from web pages by classifying their text blocks."""
