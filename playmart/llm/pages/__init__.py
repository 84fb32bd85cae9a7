"""Extract the main text of web pages: :mod:`lines` parses the HTML, and :mod:`content` selects the article."""
