"""Operators for preparing language-model training data from documents and web pages.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
package.
"""
