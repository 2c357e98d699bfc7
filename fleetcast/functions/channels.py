"""The 28 sensor channels of a four-axis assembly robot.

Messages and XML readings name a channel in full (``::[scararobot]Ax_J1.ActualPosition``);
the wide history table names it in lower snake case (``ax_j1_actual_position``).
"""

from __future__ import annotations

import re

# Prefix shared by every channel name.
PREFIX = "::[scararobot]"

# Channel suffixes in channel order: four axes with five measures each, two
# three-element position vectors, scan time and speed.
AXES = ["Ax_J1", "Ax_J2", "Ax_J3", "Ax_J6"]
AXIS_MEASURES = ["ActualPosition", "PositionCommand", "PositionError", "TorqueCommand", "TorqueFeedback"]
OTHER_SUFFIXES = [
    "CS_Cartesian.ActualPosition[0]",
    "CS_Cartesian.ActualPosition[1]",
    "CS_Cartesian.ActualPosition[2]",
    "CS_SCARA.ActualPosition[0]",
    "CS_SCARA.ActualPosition[1]",
    "CS_SCARA.ActualPosition[2]",
    "ScanTimeAverage",
    "speed",
]
SUFFIXES = [f"{axis}.{m}" for axis in AXES for m in AXIS_MEASURES] + OTHER_SUFFIXES

# Full channel names, in channel order.
CHANNELS = [PREFIX + s for s in SUFFIXES]

# Channels the forecaster does not train on.
DROPPED_MEASURES = ["PositionCommand", "TorqueFeedback"]
DROPPED_FOR_TRAINING = [PREFIX + f"{a}.{m}" for a in AXES for m in DROPPED_MEASURES] + [
    PREFIX + "ScanTimeAverage"
]
TRAINING_CHANNELS = [c for c in CHANNELS if c not in DROPPED_FOR_TRAINING]

# The channel whose zero value marks an idle robot.
SPEED = PREFIX + "speed"

# Channels plotted by default in trend charts.
TREND_CHANNELS = [
    PREFIX + "Ax_J1.ActualPosition",
    PREFIX + "Ax_J3.TorqueCommand",
    PREFIX + "CS_Cartesian.ActualPosition[0]",
    PREFIX + "CS_Cartesian.ActualPosition[1]",
]


def snake_name(channel: str) -> str:
    """History column name of a channel: prefix removed, camel case to lower snake case,
    ``.`` and ``[`` to ``_`` and ``]`` dropped."""
    s = channel[len(PREFIX):] if channel.startswith(PREFIX) else channel
    s = s.replace("]", "").replace("[", "_").replace(".", "_")
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", s)
    return s.lower()


HISTORY_COLUMNS = [snake_name(c) for c in CHANNELS]
COLUMN_OF = dict(zip(CHANNELS, HISTORY_COLUMNS))
CHANNEL_OF = dict(zip(HISTORY_COLUMNS, CHANNELS))
TRAINING_COLUMNS = [COLUMN_OF[c] for c in TRAINING_CHANNELS]
SPEED_COLUMN = COLUMN_OF[SPEED]


def history_column(channel: str) -> str:
    """History column for a full channel name or an existing history column name."""
    if channel in COLUMN_OF:
        return COLUMN_OF[channel]
    if channel in CHANNEL_OF:
        return channel
    raise KeyError(f"unknown channel {channel!r}")
