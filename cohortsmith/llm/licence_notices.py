"""Text templates for detecting common licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and the key phrases that a match must contain word for word.

    A template without key phrases is a licence name, and its full text must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Licence family names.
NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_GNU_NOTICE_TEMPLATE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU"
    " {}General Public License as published by the Free Software Foundation,"
    " either version {} of the License"
)

# Standard notices and short forms of specific licences.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "gpl-2.0",
        _GNU_NOTICE_TEMPLATE.format("", 2),
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        _GNU_NOTICE_TEMPLATE.format("", 3),
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "lgpl",
        _GNU_NOTICE_TEMPLATE.format("Lesser ", 3),
        ("Lesser General Public License",),
    ),
    Template(
        "agpl-3.0",
        _GNU_NOTICE_TEMPLATE.format("Affero ", 3),
        ("Affero General Public License",),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)),
    Template("cc-by-nc", "Licensed under CC BY-NC", ("CC BY-NC",)),
    Template("cc-by-nd", "Licensed under CC BY-ND", ("CC BY-ND",)),
    Template("cc-by-sa", "Licensed under CC BY-SA", ("CC BY-SA",)),
    Template(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial",
        ("Attribution-NonCommercial",),
    ),
    Template(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike",
        ("Attribution-ShareAlike",),
    ),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
