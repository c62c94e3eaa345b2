"""Notices and permission texts of common licences, and the phrases that each must contain."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]


#: Standard wordings by which works state their licence.
NOTICES = (
    Notice("mit", "Released under the MIT License.", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
           "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
           ("with or without fee is hereby granted", "appear in all copies")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
           ("redistribution and use in source and binary forms", "following conditions are met")),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
           "in compliance with the License.", ("apache license version 2 0", "in compliance with the license")),
    Notice("apache", "Licensed under the Apache License, Version 2.0.", ("apache license version 2 0",)),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
           ("under the terms of the gnu general public license", "free software foundation")),
    Notice("gpl", "This work is licensed under the GNU General Public License, version 3.", ("gnu general public license",)),
    Notice("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
           "Lesser General Public License as published by the Free Software Foundation", ("gnu lesser general public license",)),
    Notice("agpl", "redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
           "published by the Free Software Foundation", ("gnu affero general public license",)),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
           ("mozilla public license",)),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.",
           ("free and unencumbered software",)),
    Notice("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
           ("creative commons attribution 4 0 international",)),
    Notice("cc-by", "Licensed under CC BY 4.0.", ("cc by 4 0",)),
    Notice("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
           ("creative commons attribution sharealike",)),
    Notice("cc-by-sa", "Licensed under CC BY-SA 4.0.", ("cc by sa 4 0",)),
    Notice("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
           ("creative commons attribution noncommercial 4 0",)),
    Notice("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("cc by nc 4 0",)),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
           "rights to this work.", ("waived all copyright and related or neighboring rights",)),
)

#: Names that mention a licence wherever they stand.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
